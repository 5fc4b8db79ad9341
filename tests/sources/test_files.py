import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows_equal
from wordfall.sources.files import (
    list_deliveries,
    read_json,
    read_lines,
    read_whole_files,
    with_contents,
)


def write(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def test_lines_split_on_any_line_ending_and_never_span_files(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    folder = write(tmp_path, {"a": f"{bom}a\r\nb\r\rc", "b": f"d \n{bom}e\n", "c": ""})
    expected = [("a",), ("b",), ("",), ("c",), ("d ",), (f"{bom}e",)]
    assert_rows_equal(read_lines(spark, folder).select("line"), expected)


def test_reads_one_row_per_file_regardless_of_name_or_size(spark, tmp_path):
    contents = {
        "plain.json": "a\r\nb\n",
        "with space+%20.json": "c",
        "empty one.json": "",
    }
    folder = write(
        tmp_path / "in box", {**contents, "packed.json.gz": gzip.compress(b"d")}
    )
    files_df = read_whole_files(spark, folder)
    assert_rows_equal(
        files_df.select("content"), [("a\r\nb\n",), ("c",), ("",), ("d",)]
    )
    assert files_df.select("path").distinct().count() == 4


def test_reads_subfolders_and_skips_hidden_paths(spark, tmp_path):
    write(tmp_path / "may", {"a.json": "a", ".b.json": "b"})
    write(tmp_path / "_pending", {"c.json": "c"})
    assert_rows_equal(
        read_whole_files(spark, str(tmp_path)).select("content"), [("a",)]
    )


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_whole_files(spark, str(tmp_path)).count() == 0


def test_delivery_id_is_parsed_from_trailing_number_in_file_name(spark, tmp_path):
    folder = write(
        tmp_path, {"finds-2024-02-21-440.json": "a", "7.json": "", "-3.json": "b"}
    )
    deliveries_df = with_contents(list_deliveries(spark, folder)).drop("path")
    assert_rows_equal(deliveries_df, [(440, "a"), (7, ""), (-3, "b")])


def test_file_name_without_delivery_id_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="No delivery id in the file name"):
        list_deliveries(spark, write(tmp_path, {"finds.json": "[]"})).collect()


def test_read_json_supports_inferred_and_explicit_schemas(spark, tmp_path):
    folder = write(tmp_path, {"a.json": '[{"id": 1, "at": {"x": 2.5}},\n{"id": 2}]'})
    assert_rows_equal(
        read_json(spark, folder).select("id", "at.x"), [(1, 2.5), (2, None)]
    )
    assert_rows_equal(read_json(spark, folder, "id string"), [("1",), ("2",)])


def test_read_json_supports_json_lines(spark, tmp_path):
    folder = write(tmp_path, {"a.jsonl": '{"id": 1}\n{"id": 2}\n'})
    assert_rows_equal(read_json(spark, folder, multiline=False), [(1,), (2,)])


def test_read_json_raises_on_malformed_input(spark, tmp_path):
    # The file is intentionally truncated.
    folder = write(tmp_path, {"a.json": '[{"id": 1}, {"id"'})
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        read_json(spark, folder).collect()
