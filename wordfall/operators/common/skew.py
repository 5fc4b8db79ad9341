"""Skew handling for joins and aggregations where one key holds a large fraction of the rows.

Adaptive query execution only splits a skewed join when both sides are plain shuffles, which
excludes joins with an aggregate, and it cannot detect a small key with quadratic output. These
helpers detect hot keys up front. Detection only affects where rows are processed; no rows are
dropped. The first argument is read more than once, so it should be a table or materialized result.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize

# A key is hot if it has more rows than one task should handle: the total row count divided by the
# number of cores, clamped to these bounds.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000

# Keys ranked beyond this limit hold too small a fraction of the rows to skew a shuffle.
MAX_HOT_KEYS = 10_000

SALT = "_salt"

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]

_PROBES_PER_TASK = 100


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> HotKeys:
    """Estimate by sampling which keys exceed the per-task row limit (`rows_per_task` if given)."""
    min_rows = rows_per_task or MIN_ROWS_PER_TASK
    max_rows = rows_per_task or MAX_ROWS_PER_TASK
    fraction = min(1.0, _PROBES_PER_TASK / min_rows)
    top_keys = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .agg((F.count("*") / fraction).alias("size"))
        .filter(F.col("size") > min_rows)
        .orderBy(F.desc("size"), "key")
        .limit(MAX_HOT_KEYS + 1)
    )
    sizes = dict(top_keys.collect())
    rows_per_core = (
        sizes.pop(None, 0) / rows.sparkSession.sparkContext.defaultParallelism
    )
    limit = min(max(rows_per_core, min_rows), max_rows)
    return {
        key: 2 ** math.ceil(math.log2(n / limit))
        for key, n in sizes.items()
        if n > limit
    }


def has_hot_key(keys: Sequence[str], hot: HotKeys) -> Column:
    """Return a boolean column indicating whether the row's key is in `hot`."""
    return _key_hash_in(keys, hot) if hot else F.lit(False)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with at most one row per join key. Either side may be large.

    Rows with hot keys avoid the shuffle through a broadcast join with their lookup rows, of which
    there are at most `MAX_HOT_KEYS`. `how` must be an inner or any left join type. Pass `hot` if
    the hot keys of `rows` can be estimated from a source that is cheaper to read.
    """
    hot = detect_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    is_hot = _key_hash_in(keys, hot)
    hot_joined = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), list(keys), how
    )
    return rows.filter(~is_hot).join(lookup, list(keys), how).unionByName(hot_joined)


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int | None = None,
    both_large: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys in `rows` and replicating `right` per salt.

    `both_large` prevents a broadcast join, for exploded inputs whose size Spark underestimates.
    Work per key can be quadratic, so every hot key is salted, even beyond `MAX_HOT_KEYS`.
    """
    hot = detect_hot_keys(rows, keys, rows_per_task)
    if len(hot) >= MAX_HOT_KEYS:
        rows, right = _salt_via_join(
            rows, right, keys, rows_per_task or MIN_ROWS_PER_TASK
        )
        keys = [*keys, SALT]
    elif hot:
        rows = add_salt(rows, keys, hot)
        right = replicate_for_salts(right, keys, hot)
        keys = [*keys, SALT]
    return rows.join(right.hint("merge") if both_large else right, list(keys)).drop(
        SALT
    )


def add_salt(rows: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add a `SALT` column that distributes each hot key's rows across its salt buckets.

    The salt is a hash of the row, so it is deterministic across task retries. Exact duplicates
    get the same salt, so deduplicate first.
    """
    return rows.withColumn(
        SALT, F.pmod(F.xxhash64(F.lit(SALT), "*"), _salt_bucket_count(keys, hot))
    )


def replicate_for_salts(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Replicate each row once per `SALT` value that `add_salt` can assign to its key."""
    return rows.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), _salt_bucket_count(keys, hot) - 1))
    )


def _salt_via_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Salt `rows` and replicate `right` for any number of hot keys by joining in salt counts."""
    salt_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_task).alias(SALT)
    )
    salt_counts, n_salts = materialize(salt_counts.filter(F.col(SALT) > 1)), F.nvl(
        SALT, F.lit(1)
    )
    rows, right = (
        lookup_join(side, salt_counts, keys, "left") for side in (rows, right)
    )
    return (
        rows.withColumn(SALT, F.pmod(F.xxhash64(F.lit(SALT), "*"), n_salts)),
        right.withColumn(SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def _salt_bucket_count(keys: Sequence[str], hot: HotKeys) -> Column:
    """Return the key's salt bucket count. Counts are powers of two, so few set lookups suffice."""
    hashes_by_count = defaultdict(list)
    for key_hash, n_salts in hot.items():
        hashes_by_count[n_salts].append(key_hash)
    cases = (
        F.when(_key_hash_in(keys, hashes), n_salts)
        for n_salts, hashes in hashes_by_count.items()
    )
    return F.coalesce(*cases, F.lit(1)).cast("bigint")


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    # Build a SQL string so that thousands of values are sent to the JVM in a single call.
    columns = ", ".join(f"`{key}`" for key in keys)
    values = ", ".join(f"{h}L" for h in hashes)
    return F.expr(f"xxhash64({columns}) IN ({values})")
