import pytest

from tests.support.compare import assert_rows_equal
from tests.support.failures import fail_at_commit
from tests.support.tables import (
    make_timestamp,
    make_lines_df,
    make_point,
    make_record,
    make_records_df,
    table,
)
from wordfall.jobs.merges import (
    merge_catalog_updates,
    merge_history,
    merge_locations,
    merge_uploads,
)
from wordfall.operators.records.history import as_of
from wordfall.sources.store import TableStore


def make_change_row(update_id, op, changed_at, arrived_at, record_id, name=None):
    return (update_id, op, changed_at, arrived_at, *make_record(record_id, name=name))


@pytest.mark.usefixtures("any_limits")
def test_late_changes_do_not_overwrite_newer_changes_across_restarts(spark, tmp_path):
    catalog = [make_record("kept", name="old")] * 2 + [make_record(None, name="old")]
    catalog += [make_record("fixed", name="old")] * 30 + [
        make_record("gone"),
        make_record("back"),
    ]
    change_feed = [
        make_change_row(
            1, "upsert", make_timestamp(1, 20), make_timestamp(1, 20), "fixed", "newer"
        ),
        make_change_row(
            2, "delete", make_timestamp(1, 20), make_timestamp(1, 20), "gone"
        ),
        make_change_row(
            3, "delete", make_timestamp(1, 20), make_timestamp(1, 20), "back"
        ),
        make_change_row(
            4, "upsert", make_timestamp(1, 10), make_timestamp(2, 5), "fixed", "late"
        ),
        make_change_row(
            5, "upsert", make_timestamp(1, 10), make_timestamp(2, 5), "gone", "late"
        ),
        make_change_row(
            6,
            "upsert",
            make_timestamp(1, 20),
            make_timestamp(3, 5),
            "back",
            "same time",
        ),
        make_change_row(7, "delete", make_timestamp(3, 6), make_timestamp(3, 6), None),
    ]

    def merge():
        store = TableStore(spark, str(tmp_path))
        updates = table(spark, change_feed * 2, "meteorite_updates")
        merged = merge_catalog_updates(store, make_records_df(spark, catalog), updates)
        return merged.select("id", "name", "update_id")

    expected = [("kept", "old", None)] * 2 + [(None, "old", None)]
    expected += [("fixed", "newer", 1), ("back", "same time", 6)]
    with fail_at_commit(3):
        merge()
    assert_rows_equal(merge(), expected)

    committed_paths = TableStore(spark, str(tmp_path)).paths("catalog")
    assert_rows_equal(merge(), expected)
    assert TableStore(spark, str(tmp_path)).paths("catalog") == committed_paths

    change_feed.append(
        make_change_row(
            8,
            "upsert",
            make_timestamp(3, 30),
            make_timestamp(3, 30),
            "added",
            "end of month",
        )
    )
    assert_rows_equal(merge(), [*expected, ("added", "end of month", 8)])


def test_small_monthly_batch_writes_only_changed_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    catalog = make_records_df(spark, [make_record(str(i)) for i in range(100)])
    change_feed = [
        make_change_row(1, "upsert", make_timestamp(1), make_timestamp(1), "5", "new"),
        make_change_row(2, "delete", make_timestamp(2), make_timestamp(2), "6"),
    ]
    merged = merge_catalog_updates(
        store, catalog, table(spark, change_feed, "meteorite_updates")
    )
    assert_rows_equal(merged.groupBy("name").count(), [("n", 98), ("new", 1)])
    assert store.paths("catalog")[0].rpartition("/")[2].startswith("000001")
    assert store.read("catalog_changes").count() == 2


@pytest.mark.usefixtures("any_limits")
def test_history_orders_late_changes_by_event_time(spark, tmp_path):
    catalog = [make_record("a", name="first")] * 2 + [make_record(None, name="no id")]
    change_feed = [
        make_change_row(
            1, "upsert", make_timestamp(1, 20), make_timestamp(1, 20), "a", "third"
        ),
        make_change_row(
            2, "upsert", make_timestamp(1, 10), make_timestamp(2, 5), "a", "late second"
        ),
        make_change_row(3, "delete", make_timestamp(1, 20), make_timestamp(2, 5), "a"),
        make_change_row(
            4, "upsert", make_timestamp(2, 6), make_timestamp(2, 6), "a", "back"
        ),
        make_change_row(5, "delete", make_timestamp(2, 6), make_timestamp(2, 6), None),
    ]

    def merge():
        updates = table(spark, change_feed * 2, "meteorite_updates")
        return merge_history(
            TableStore(spark, str(tmp_path)), make_records_df(spark, catalog), updates
        )

    with fail_at_commit(3):
        merge()
    for _ in range(2):
        assert_rows_equal(
            merge().select("name", "valid_from", "valid_to", "status"),
            [("first", None, make_timestamp(1, 10), "replaced")] * 2
            + [
                (
                    "late second",
                    make_timestamp(1, 10),
                    make_timestamp(1, 20),
                    "replaced",
                ),
                ("third", make_timestamp(1, 20), make_timestamp(1, 20), "deleted"),
                ("back", make_timestamp(2, 6), None, "current"),
                ("no id", None, None, "current"),
            ],
        )
    history = merge().filter("id = 'a'")
    for timestamp, expected_names in [
        (make_timestamp(1, 9), ["first"] * 2),
        (make_timestamp(1, 10), ["late second"]),
        (make_timestamp(1, 20), []),
    ]:
        assert [
            row.name for row in as_of(history, timestamp).collect()
        ] == expected_names


def test_merge_uploads_deduplicates_and_reads_corpus_once(spark, tmp_path):
    uploads = [(1, "f", make_timestamp(1), "a b")] * 2 + [
        (2, "f", make_timestamp(2), "a b"),
        (3, "f", make_timestamp(2), None),
    ]

    def merge(corpus):
        store = TableStore(spark, str(tmp_path))
        return merge_uploads(
            store, make_lines_df(spark, corpus), table(spark, uploads, "text_uploads")
        )

    with fail_at_commit(3):
        merge(["a c"])
    for _ in range(2):
        assert_rows_equal(
            merge(["ignored"]),
            [("a", 3, 2, False), ("b", 2, 2, True), ("c", 1, 0, False)],
        )
    uploads.append((4, "f", make_timestamp(2, 28), "c"))
    assert_rows_equal(
        merge([]), [("a", 3, 2, False), ("b", 2, 2, True), ("c", 2, 1, False)]
    )


def test_merge_locations_is_idempotent(spark, tmp_path):
    catalog = make_records_df(
        spark,
        [make_record("1", geo=make_point(0, 2, kind=None))] * 2 + [make_record("2")],
    )
    entries = [
        (1, None, -0.0, 2.0, make_timestamp(1)),
        (2, "Point", 0.0, 2.0, make_timestamp(1)),
    ]

    def merge():
        store = TableStore(spark, str(tmp_path))
        return merge_locations(store, catalog, table(spark, entries, "extra_locations"))

    with fail_at_commit(2):
        merge()
    for _ in range(2):
        assert_rows_equal(merge(), [(None, 0.0, 2.0, 2, 1), ("Point", 0.0, 2.0, 0, 1)])
    entries.append((3, "Point", 0.0, 2.0, make_timestamp(1)))
    assert_rows_equal(merge(), [(None, 0.0, 2.0, 2, 1), ("Point", 0.0, 2.0, 0, 2)])
