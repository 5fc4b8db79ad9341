from tests.support.compare import assert_rows_equal
from wordfall.sources.files import stream_deliveries
from wordfall.sources.store import TableStore
from wordfall.streaming.records import start_record_ingest


def test_task_count_is_bounded_for_many_small_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(600):
        (input_dir / f"{i}.json").write_text("[{}]")
    query = start_record_ingest(
        stream_deliveries(spark, str(input_dir)), store, folder=str(input_dir)
    )
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert (
        max(stage.numTasks for stage in stages)
        <= 3 * spark.sparkContext.defaultParallelism
    )
    assert_rows_equal(
        store.read("deliveries"), [(i, "loaded", 1, 1, 0) for i in range(600)]
    )
