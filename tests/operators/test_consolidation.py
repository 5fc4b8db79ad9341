import random
from itertools import combinations

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import make_point, make_record, make_records_df
from wordfall.operators.records.consolidation import consolidate


def is_match(left, right):
    names = [(row[1] or "").strip(" ").lower() for row in (left, right)]
    is_nearby = all(
        abs(float(left[axis]) - float(right[axis])) <= 0.1 for axis in (6, 7)
    )
    return (left[0] is not None and left[0] == right[0]) or (
        names[0] == names[1] != "" and is_nearby
    )


def survivorship_key(row):
    return (
        row[0] is None,
        row[:8].count(None),
        [(value is None, value) for value in row[:8]],
    )


@pytest.mark.usefixtures("any_limits")
def test_consolidation_matches_brute_force(spark):
    rng, rows = random.Random(0), []
    for _ in range(70):
        lat, lon = rng.randrange(1, 90), rng.randrange(-45, 45)
        name = rng.choice(["Ås", " ås ", "b", ""])
        for _ in range(rng.randrange(1, 9)):
            position = (str((base + rng.randrange(5)) / 100) for base in (lat, lon))
            id, mass = rng.choice([None, str(rng.randrange(2000))]), rng.choice(
                [None, "1", "2"]
            )
            rows += [make_record(id, *position, name=name, mass=mass)] * rng.randint(
                1, 2
            )
    clusters = {i: {i} for i in range(len(rows))}
    for a, b in combinations(clusters, 2):
        if is_match(rows[a], rows[b]):
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    groups = [
        [rows[i] for i in cluster] for cluster in set(map(frozenset, clusters.values()))
    ]
    survivors = [
        (
            min(group, key=survivorship_key),
            {row[0] for row in group} - {None},
            len(group),
        )
        for group in groups
    ]

    result = consolidate(make_records_df(spark, rows))
    assert_rows_equal(
        result.finds.drop("geolocation"),
        [(*survivor[:8], len(ids), n) for survivor, ids, n in survivors],
    )
    assert_rows_equal(
        result.ids, [(id, survivor[0]) for survivor, ids, _ in survivors for id in ids]
    )


def test_rows_without_valid_position_match_by_id_only_and_survivor_is_intact(spark):
    rows = [
        make_record("1", "0", "0"),
        make_record("2", "0", "0"),
        make_record("2", "0", "0", make_point(3, 4)),
    ]
    rows += [make_record(None, "95", "1")] * 2
    result_df = consolidate(make_records_df(spark, rows)).finds.select(
        "id", "geolocation.coordinates", "n_rows"
    )
    assert_rows_equal(
        result_df, [("1", None, 1), ("2", [3, 4], 2), (None, None, 1), (None, None, 1)]
    )
