"""Test that each stream recovers from two mid-batch failures and matches the batch result."""

import os
import time
from datetime import date
from functools import partial

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.failures import fail_at_commit
from tests.support.tables import (
    EDGE_CASE_TEXTS,
    make_timestamp,
    make_point,
    make_record,
    sites,
    write_table,
)
from wordfall.sources.files import stream_deliveries, stream_lines
from wordfall.sources.store import TableStore
from wordfall.sources.tables import stream_table
from wordfall.streaming import locations, records, text

pytestmark = pytest.mark.usefixtures("scalable_plans")


def run(spark, tmp_path, start_query, table_name, batches):
    """Run a stream with one file per micro-batch, failing once before a commit and once just after."""
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    input_dir.mkdir()

    def process_available():
        if table_name:
            stream = stream_table(spark, str(input_dir), table_name, files_per_batch=1)
        else:
            stream = stream_lines(spark, str(input_dir), files_per_batch=1)
        start_query(stream, TableStore(spark, store_dir)).awaitTermination()

    def write_batch(batch_index):
        path = input_dir / f"batch-{batch_index}"
        if table_name:
            write_table(path, table_name, batches[batch_index])
        else:
            path.write_bytes("\n".join(batches[batch_index]).encode())
        os.utime(path, (path.stat().st_atime, path.stat().st_mtime + batch_index))

    write_batch(0)
    process_available()
    for batch_index in range(1, len(batches)):
        write_batch(batch_index)
    for after_commit in (False, True):
        with fail_at_commit(1, after_commit):
            process_available()
    process_available()
    return TableStore(spark, store_dir)


def make_corpus_rows(*lines, genre=None, written_at=None):
    return [(0, 0, 1, genre, written_at, line) for line in lines]


def make_location_rows(positions):
    return [
        (i, "Point", lon, lat, make_timestamp(1))
        for i, (lat, lon) in enumerate(positions)
    ]


def test_word_counts(spark, tmp_path):
    texts = [line for line in EDGE_CASE_TEXTS if line]
    store = run(
        spark, tmp_path, text.start_word_counts, None, [texts, ["p new"], texts[:5]]
    )
    expected = brute_force.word_counts([*texts, "p new", *texts[:5]])
    assert_rows_equal(store.read("word_counts"), expected.items())


def test_stream_without_input_creates_empty_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    (tmp_path / "inbox").mkdir()
    text.start_word_counts(
        stream_lines(spark, str(tmp_path / "inbox")), store
    ).awaitTermination()
    assert store.read("word_counts").columns == ["word", "n"]


def test_files_are_processed_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, age_in_days in [("new.txt", 0), ("old.txt", 400)]:
        (input_dir / name).write_text("word")
        os.utime(input_dir / name, (time.time(), time.time() - age_in_days * 86_400))
        store = TableStore(spark, str(tmp_path / "store"))
        text.start_word_counts(
            stream_lines(spark, str(input_dir)), store
        ).awaitTermination()
    assert_rows_equal(store.read("word_counts"), [("word", 2)])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = text.start_word_counts(
        stream_lines(spark, str(input_dir)), store, every="100 milliseconds"
    )
    try:
        for n in (1, 2):
            (input_dir / f".{n}.txt").write_text("again")
            (input_dir / f".{n}.txt").rename(input_dir / f"{n}.txt")
            # The first call may return based on a listing taken just before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(store.read("word_counts"), [("again", n)])
    finally:
        query.stop()


def test_two_streams_can_share_a_store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for n in range(4):
        (input_dir / f"{n}.txt").write_text("on no")
    stream = stream_lines(spark, str(input_dir), files_per_batch=1)
    for query in [
        text.start_word_counts(stream, store),
        text.start_anagram_groups(stream, store),
    ]:
        query.awaitTermination()
    assert_rows_equal(store.read("word_counts"), [("on", 4), ("no", 4)])
    assert_rows_equal(store.read("anagram_groups"), [("no", 8, "no, on")])


def test_bigram_counts_accumulate_across_batches_and_ignore_duplicate_uploads(
    spark, tmp_path
):
    first = (1, "f", make_timestamp(1), "p q\nr s\n" * 5)
    second = (2, "f", make_timestamp(4), "p q\rr s\r" * 5 + "p q")
    batches = [[first, first], [second], [first, (3, "f", make_timestamp(1), None)]]
    store = run(spark, tmp_path, text.start_frequent_bigrams, "text_uploads", batches)
    assert_rows_equal(store.read("frequent_bigrams"), [("p q", 11)])


def test_new_anagram_group_includes_occurrences_from_earlier_batches(spark, tmp_path):
    batches = [
        make_corpus_rows("silent silent the"),
        make_corpus_rows("the", None),
        make_corpus_rows("Listen!"),
    ]
    store = run(spark, tmp_path, text.start_anagram_groups, "corpus_lines", batches)
    assert_rows_equal(store.read("anagram_groups"), [("eilnst", 3, "listen, silent")])


def test_late_lines_update_aggregates_for_their_event_date(spark, tmp_path):
    batches = [
        make_corpus_rows("a bb", None, written_at=make_timestamp(1, 1, 23))
        + make_corpus_rows("no time"),
        make_corpus_rows("?", genre="news", written_at=make_timestamp(12)),
        make_corpus_rows("cccccc", written_at=make_timestamp(1)),
    ]
    store = run(spark, tmp_path, text.start_daily_words, "corpus_lines", batches)
    assert_rows_equal(
        store.read("daily_words"),
        [
            (date(2024, 1, 1), None, 3, 3, 3.0, 6),
            (date(2024, 12, 1), "news", 1, 0, None, None),
        ],
    )


def test_each_file_is_ingested_or_quarantined_once(spark, tmp_path):
    # Synthetic deliveries, one of which is intentionally truncated.
    valid_json = '[{"id": 1}, {"reclat": 1, "reclong": "2", "geolocation": {"coordinates": [1, 2]}}]'
    contents = [
        [(1, valid_json), (2, None)],
        [(3, valid_json), (4, valid_json[:-1])],
        [(5, "[]")],
    ]
    batches = [
        [(i, "f", make_timestamp(1), content) for i, content in batch]
        for batch in contents
    ]
    store = run(
        spark, tmp_path, records.start_record_ingest, "meteorite_files", batches
    )
    assert_rows_equal(
        store.read("deliveries"),
        [
            (1, "loaded", 2, 1, 1),
            (2, "rejected", 0, 0, 0),
            (3, "loaded", 2, 1, 1),
            (4, "rejected", 0, 0, 0),
            (5, "loaded", 0, 0, 0),
        ],
    )
    records_df = store.read("records").select("delivery_id", "id")
    assert_rows_equal(records_df, [(1, "1"), (1, None), (3, "1"), (3, None)])
    assert_rows_equal(
        store.read("quarantine"),
        [
            (2, "f", make_timestamp(1), None),
            (4, "f", make_timestamp(1), valid_json[:-1]),
        ],
    )


def test_empty_file_is_rejected_once_even_without_other_new_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for delivery_id, content in enumerate(["", "[]", ""]):
        (input_dir / f"{delivery_id}.json").write_text(content)
        stream = stream_deliveries(spark, str(input_dir))
        records.start_record_ingest(
            stream, store, folder=str(input_dir)
        ).awaitTermination()
    status_df = store.read("deliveries").select("delivery_id", "status")
    assert_rows_equal(status_df, [(0, "rejected"), (1, "loaded"), (2, "rejected")])
    assert_rows_equal(store.read("quarantine"), [(0, ""), (2, "")])


def test_aggregates_reflect_upserts_and_deletes(spark, tmp_path):
    def make_update(update_id, op, month, record_id, fall=None, mass=None):
        return (
            update_id,
            op,
            make_timestamp(month),
            make_timestamp(6),
            *make_record(record_id, fall=fall, mass=mass),
        )

    batches = [
        [
            make_update(1, "upsert", 2, "a", "Fell", "1e300"),
            make_update(2, "upsert", 2, "b", "emptied", "5"),
        ],
        [
            make_update(3, "upsert", 3, "a", "Fell", "0.1"),
            make_update(4, "delete", 3, "b"),
        ],
        [
            make_update(5, "upsert", 1, "b", "late"),
            make_update(6, "upsert", 1, "c", "Fell", "0.3"),
        ],
        [
            make_update(1, "upsert", 2, "a", "Fell", "1e300"),
            make_update(7, "upsert", 1, "d", None, "7 g"),
        ],
        [make_update(8, "upsert", 1, None, "no id", "1")],
    ]
    store = run(spark, tmp_path, records.start_fall_mass, "meteorite_updates", batches)
    assert_rows_equal(store.read("fall_mass"), [("Fell", 2, 0.2), (None, 1, None)])


def test_each_invalid_update_emits_one_alert(spark, tmp_path):
    missing = (
        1,
        "upsert",
        make_timestamp(1),
        make_timestamp(1),
        *make_record(None, geo=make_point(1)),
    )
    mismatch = (
        2,
        "upsert",
        make_timestamp(1),
        make_timestamp(1),
        *make_record("a", "1", "2", make_point(1, 2)),
    )
    corrected = (
        3,
        "upsert",
        make_timestamp(2),
        make_timestamp(2),
        *make_record("a", "1", "2", make_point(2, 1)),
    )
    deleted = (4, "delete", make_timestamp(3), make_timestamp(3), *make_record("a"))
    batches = [[missing, missing], [mismatch, deleted], [corrected, missing, mismatch]]
    store = run(
        spark, tmp_path, records.start_coordinate_alerts, "meteorite_updates", batches
    )
    assert_rows_equal(
        store.read("alerts"), [(1, None, "missing"), (2, "a", "mismatch")]
    )


def test_closest_pairs_span_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wordfall.sources.store.APPENDS_PER_COMPACTION", 3)
    positions = [*brute_force.generate_edge_case_sites(1), (0.0, 1e-9)]
    rows = make_location_rows([*positions, (0.0, 0.0), (45.0, 405.0)])
    batches = [rows[100:103], rows[::2], rows[1::2], rows[::3]]
    store = run(
        spark, tmp_path, locations.start_closest_pairs, "extra_locations", batches
    )
    assert_rows_equal(
        store.read("closest_pairs"), brute_force.site_pairs(positions)[:15]
    )
    assert_rows_equal(store.read("places").drop("area").distinct(), positions)
    assert len(store.paths("places")) == 2


def test_each_location_is_matched_once(spark, tmp_path):
    known_sites = brute_force.generate_edge_case_sites(2) + [(0.0, 0.001)]
    query_positions = (
        brute_force.generate_edge_case_sites(3)[::4] + known_sites[::30] * 2
    )
    rows = make_location_rows([*query_positions, (0.0, 0.0), (45.0, 405.0)])
    start_query = partial(
        locations.start_location_matches, sites=sites(spark, known_sites)
    )
    store = run(
        spark, tmp_path, start_query, "extra_locations", [rows[i::3] for i in range(3)]
    )

    expected = [(len(query_positions), 0, None), (len(query_positions) + 1, 0, None)]
    for i, position in enumerate(query_positions):
        distances = [
            d
            for site in known_sites
            if (d := brute_force.haversine_distance(site, position)) <= 1
        ]
        expected.append((i, len(distances), min(distances, default=None)))
    assert_rows_equal(store.read("matches"), expected)
