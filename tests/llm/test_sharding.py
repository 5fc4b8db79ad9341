import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import assert_rows_equal
from wordfall.llm.sharding import kd_tree_shards
from wordfall.sources.tables import create_literal_df


def bytes_per_shard(rows):
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def build_reference_kd_tree(
    points, first_shard, n_shards, byte_offset, target_bytes, widths
):
    """Map the ID of each point (id, size, x, y) to a shard using a sort-based k-d tree."""
    if n_shards == 1:
        return {point[0]: first_shard for point in points}
    axis = max((2, 3), key=lambda a: extent(points, a) / widths[a])
    points, n_left, left_bytes = sorted(points, key=lambda point: point[axis]), 0, 0
    while (
        byte_offset + left_bytes + points[n_left][1] / 2
        <= (first_shard + n_shards // 2) * target_bytes
    ):
        n_left, left_bytes = n_left + 1, left_bytes + points[n_left][1]
    n_left_shards = n_shards // 2
    left_assignments = build_reference_kd_tree(
        points[:n_left], first_shard, n_left_shards, byte_offset, target_bytes, widths
    )
    return left_assignments | build_reference_kd_tree(
        points[n_left:],
        first_shard + n_left_shards,
        n_shards - n_left_shards,
        byte_offset + left_bytes,
        target_bytes,
        widths,
    )


def extent(points, axis):
    return max(point[axis] for point in points) - min(point[axis] for point in points)


@pytest.mark.usefixtures("tiny_limits")
def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(0)
    points = [
        (i, rng.randint(10, 400), rng.expovariate(1), rng.gauss(0, 900))
        for i in range(400)
    ]
    rows = [(i, str(i).ljust(size - 1), x, y) for i, size, x, y in points]
    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, x double, y double"
    )
    total_bytes = sum(point[1] for point in points)
    result = kd_tree_shards(
        docs_df, ["x", "y"], target_bytes=total_bytes // 6 + 1
    ).collect()

    widths = {axis: extent(points, axis) for axis in (2, 3)}
    assert {row.doc_id: row.shard for row in result} == build_reference_kd_tree(
        points, 0, 6, 0, total_bytes / 6, widths
    )
    assert all(
        abs(size - total_bytes / 6) <= 400 for size in bytes_per_shard(result).values()
    )


def test_duplicates_are_colocated_unless_shard_would_overflow(spark):
    rows = [(i, f"text {i // 3:04d}", f"l{i % 3}", "hot") for i in range(600)]
    rows += [(i, "hot text.", "l0", "hot") for i in range(600, 900)]
    result = kd_tree_shards(
        make_documents_df(spark, rows), ["lang", "source"], n_shards=4
    ).collect()
    assert all(abs(size - 2250) <= 30 for size in bytes_per_shard(result).values())
    assert (
        len({(row.doc_id // 3, row.shard) for row in result if row.doc_id < 600}) == 200
    )


def test_all_edge_case_rows_are_assigned_regardless_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        kd_tree_shards(
            make_documents_df(spark, EDGE_CASE_TEXTS[::step], n_partitions),
            ["n_chars", "lang"],
            n_shards=4,
        )
        for step, n_partitions in [(1, 1), (-1, 4)]
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows_equal(
        single_partition_df.select("doc_id", "size", "text_crc32"), expected
    )
    assert set(bytes_per_shard(single_partition_df.collect())) <= {0, 1, 2, 3}


def test_non_finite_coordinates_are_treated_as_minimum(spark):
    values = [float("nan"), float("inf"), None, 1.0, 2.0, 3.0, 4.0, 5.0]
    rows = [(i, str(i), x) for i, x in enumerate(values)]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string, x double")
    result_df = kd_tree_shards(docs_df, ["x"], n_shards=2).select("doc_id", "shard")
    assert_rows_equal(result_df, [(i, i // 4) for i in range(8)])


def test_empty_input_returns_no_rows(spark):
    assert (
        kd_tree_shards(make_documents_df(spark, []), ["n_chars"], n_shards=2).count()
        == 0
    )
