import pytest

from tests.support.compare import assert_rows_equal
from tests.support.sessions import override_conf
from tests.support.tables import make_timestamp, make_record, write_table
from wordfall.sources.store import TableStore
from wordfall.sources.tables import stream_table
from wordfall.streaming.records import start_fall_mass

STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


def test_state_store_holds_one_row_per_bucket(spark, tmp_path):
    def make_updates(base_update_id, op, month, ids, fall=None, mass=None):
        return [
            (
                base_update_id + i,
                op,
                make_timestamp(month),
                make_timestamp(6),
                *make_record(f"é{i}", fall=fall, mass=mass),
            )
            for i in ids
        ]

    batches = [
        make_updates(0, "upsert", 2, range(100), "Fell", "1")
        + make_updates(100, "delete", 3, range(10)),
        make_updates(200, "upsert", 1, range(100), "late", "5")
        + make_updates(300, "upsert", 2, range(40), "Found", "3"),
    ]
    input_dir = tmp_path / "inbox"
    store = TableStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    stream = stream_table(spark, str(input_dir), "meteorite_updates")
    for batch_index, batch in enumerate(batches):
        write_table(input_dir / f"batch-{batch_index}", "meteorite_updates", batch)
        with override_conf(spark, STATE_ROW_TRACKING_CONF):
            query = start_fall_mass(stream, store, buckets=3)
            query.awaitTermination()
    assert_rows_equal(store.read("fall_mass"), [("Fell", 60, 1.0), ("Found", 30, 3.0)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    with pytest.raises(ValueError, match="3 buckets"):
        start_fall_mass(stream, store, buckets=4)
