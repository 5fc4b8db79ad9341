import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import make_timestamp, write_table
from wordfall.cli import main
from wordfall.sources.store import TableStore

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "store")


def test_show_prints_report_result(inbox, output, capsys):
    (inbox / "a.txt").write_text("stone iron stone")
    main(["text-report", str(inbox), output])
    capsys.readouterr()
    main(["show", output, "top_words", "--rows", "1"])
    stdout = capsys.readouterr().out
    assert "|stone|2" in stdout
    assert "iron" not in stdout


@pytest.mark.parametrize(
    ("query", "table"), [("fall_counts", "fall_counts"), ("record_validation", "clean")]
)
def test_query_writes_result_to_output_store(spark, data_dirs, output, query, table):
    main(["query", query, data_dirs["odd"], "--output", output])
    assert not TableStore(spark, output).read(table).isEmpty()


def test_infer_schema_runs_without_output_folder(inbox, capsys):
    (inbox / "a.json").write_text('[{"at": {"x": 1}}]')
    main(["infer-schema", str(inbox)])
    assert "|at.x|bigint" in capsys.readouterr().out


def test_look_up_finds_word_in_stored_index(data_dirs, output, capsys):
    main(["query", "inverted_index", data_dirs["odd"], "--output", output])
    capsys.readouterr()
    main(["look-up", output, "silent"])
    assert capsys.readouterr().out.count("|silent|") == 1


def test_deliveries_stream_resumes_after_restart(spark, inbox, output):
    # Synthetic deliveries; the second is intentionally truncated.
    for name, content in [
        ("finds-1.json", '[\n{"id": "a"}\n]'),
        ("finds-2.json", "[{"),
    ]:
        (inbox / name).write_text(content)
        main(["stream", "deliveries", str(inbox), output])
    delivery_log = (
        TableStore(spark, output)
        .read("deliveries")
        .select("delivery_id", "status", "n_records")
    )
    assert_rows_equal(delivery_log, [(1, "loaded", 1), (2, "rejected", 0)])


def test_matches_stream_requires_catalog(spark, data_dirs, inbox, output):
    write_table(
        inbox / "a.parquet",
        "extra_locations",
        [(1, "Point", 8.766, 50.809, make_timestamp(1))],
    )
    with pytest.raises(SystemExit):
        main(["stream", "matches", str(inbox), output])
    main(["stream", "matches", str(inbox), output, "--catalog", data_dirs["odd"]])
    assert_rows_equal(TableStore(spark, output).read("matches"), [(1, 2, 0.0)])
