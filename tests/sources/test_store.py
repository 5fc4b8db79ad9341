import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import table
from wordfall.sources import store as store_module
from wordfall.sources.store import TableStore


def make_counts_df(spark, *rows):
    return table(spark, rows, "key string, n bigint", partitions=1)


def test_reopened_store_reads_latest_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", make_counts_df(spark, ("a", 1)))
    with store.commit(month="2024-02"):
        store.replace("t", make_counts_df(spark, ("b", 2)))
        store.append("t", make_counts_df(spark, ("b", 2)))

    reopened = TableStore(spark, str(tmp_path))
    assert_rows_equal(reopened.read("t"), [("b", 2), ("b", 2)])
    assert_rows_equal(spark.read.parquet(*reopened.paths("t")), [("b", 2), ("b", 2)])
    assert reopened.note("month") == "2024-02"


def test_interrupted_commit_leaves_store_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", make_counts_df(spark, ("a", 1)))
    with pytest.raises(InterruptedError), store.commit(month="2024-02"):
        store.replace("t", make_counts_df(spark, ("b", 2)))
        store.append("other", make_counts_df(spark, ("c", 3)))
        raise InterruptedError

    for reader in (store, TableStore(spark, str(tmp_path))):
        assert_rows_equal(reader.read("t"), [("a", 1)])
        assert "other" not in reader
        assert reader.note("month") is None


def test_upserts_overwrite_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "UPSERTS_PER_COMPACTION", 2)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for rows in [
        [("a", 1), (None, 1)],
        [("a", None), ("b", 1)],
        [(None, 5)],
        [],
        [("b", 7)],
    ]:
        with store.commit():
            store.upsert("t", make_counts_df(spark, *rows), ["key"])
        expected.update(rows)
        assert_rows_equal(store.read("t"), expected.items())
        assert len(store.paths("t")) <= 2


def test_cleanup_removes_only_stale_folders_written_by_same_instance(spark, tmp_path):
    TableStore(spark, str(tmp_path)).publish(
        "t", make_counts_df(spark, ("earlier run", 1))
    )
    (tmp_path / "t" / "notes.txt").write_text("not the store's")
    paths_before = set((tmp_path / "t").iterdir())

    store = TableStore(spark, str(tmp_path))
    for n in range(4):
        store.publish("t", make_counts_df(spark, ("a", n)))
    paths_after = set((tmp_path / "t").iterdir())
    assert paths_before <= paths_after
    assert len(paths_after - paths_before) == 2


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.publish("t", make_counts_df(spark, ("first", 1)))
    with pytest.raises(RuntimeError, match="Another job has committed"):
        second.publish("t", make_counts_df(spark, ("second", 1)))
    assert_rows_equal(TableStore(spark, str(tmp_path)).read("t"), [("first", 1)])


def test_empty_tables_preserve_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.commit():
        store.declare("declared", "key string, n bigint")
        store.replace("partitioned", make_counts_df(spark), partition_by=["n"])
    for name in ("declared", "partitioned"):
        assert store.read(name).dtypes == [("key", "string"), ("n", "bigint")]
        assert store.read(name).isEmpty()


def test_invalid_operations_raise(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(KeyError, match="no committed table named 't'"):
        store.read("t")
    with pytest.raises(RuntimeError, match="only be written inside"):
        store.replace("t", make_counts_df(spark))
    with pytest.raises(RuntimeError, match="cannot be nested"), store.commit():
        store.publish("t", make_counts_df(spark))

    store.publish("t", make_counts_df(spark))
    with pytest.raises(ValueError, match="does not have the columns"), store.commit():
        store.append("t", make_counts_df(spark).drop("n"))
    with pytest.raises(ValueError, match="does not have the columns"), store.commit():
        store.upsert("t", make_counts_df(spark), ["key"])


def test_appends_are_compacted_by_generation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wordfall.sources.store.APPENDS_PER_COMPACTION", 2)
    for number in range(7):
        store = TableStore(spark, str(tmp_path))
        with store.commit():
            store.append("numbers", spark.range(number, number + 1))
    assert_rows_equal(store.read("numbers"), [(number,) for number in range(7)])
    assert [spark.read.parquet(path).count() for path in store.paths("numbers")] == [
        4,
        2,
        1,
    ]
