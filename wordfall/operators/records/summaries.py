"""Counts and mass statistics of the catalogue. Duplicate rows and ids are all counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.functions.numbers import parse_double
from wordfall.functions.records import lacks_coordinates, parse_year
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import with_running_totals
from wordfall.operators.common.skew import lookup_join
from wordfall.sources.tables import create_literal_df

PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def average_mass(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row with the mean mass and the counts of valid and malformed masses.

    If `strict`, a malformed mass fails the job instead of being counted.
    """
    masses = records.select("mass", parse_double("mass", strict).alias("grams"))
    return masses.agg(
        F.avg("grams").alias("avg_mass"),
        F.count("grams").alias("n_values"),
        (F.count("mass") - F.count("grams")).alias("n_malformed"),
    )


def category_counts(records: DataFrame, category_col: str = "fall") -> DataFrame:
    """Count records per distinct value of a column, including null, in descending count order."""
    counts = records.groupBy(category_col).agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), category_col)


def decade_summary(records: DataFrame) -> DataFrame:
    """Roll up the record count, mean mass and missing-coordinate count by decade and fall."""
    decade = F.floor(parse_year() / 10) * 10
    base_aggregates = (
        records.withColumns({"decade": decade, "mass": parse_double("mass")})
        .groupBy("decade", "fall")
        .agg(
            F.count("*").alias("n"),
            F.sum("mass").alias("mass"),
            F.count("mass").alias("n_mass"),
            F.count_if(lacks_coordinates()).alias("n_missing"),
        )
    )
    # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_row = create_literal_df(records.sparkSession, [[0]], "n bigint")
    grain = F.lit(["decade_fall", "decade", "total"])[
        F.grouping("decade") + F.grouping("fall")
    ]
    return (
        base_aggregates.unionByName(zero_row, allowMissingColumns=True)
        .rollup("decade", "fall")
        .agg(
            grain.alias("grain"),
            total("n").alias("n"),
            F.try_divide(F.sum("mass"), F.sum("n_mass")).alias("avg_mass"),
            total("n_missing").alias("n_missing"),
        )
        .select("grain", "decade", "fall", "n", "avg_mass", "n_missing")
        .filter("n > 0 OR grain = 'total'")
    )


def mass_statistics(records: DataFrame, group_col: str = "recclass") -> DataFrame:
    """Return each group's mean, exact median and maximum mass, and the smallest id at the maximum.

    The median is derived from running counts over all groups' sorted masses, so no task has to hold
    all values of a group.
    """
    # Wrap the key in a struct to make the join null-safe.
    key = F.struct(group_col).alias("key")
    mass = F.col("mass")
    masses = (
        records.groupBy(key, parse_double("mass").alias("mass"))
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .withColumn("n_mass", F.when(mass.isNotNull(), F.col("n")).otherwise(0))
    )
    ranked = materialize(
        with_running_totals(masses, ["key", "mass"], last_place=F.col("n_mass"))
    )
    ranked = ranked.withColumn("first_place", F.col("last_place") - F.col("n_mass") + 1)

    median_rank = (F.min("first_place") + F.max("last_place")) / 2
    joined = lookup_join(
        ranked, ranked.groupBy("key").agg(median_rank.alias("middle")), ["key"]
    )
    spans_median = F.expr("first_place <= ceil(middle) AND last_place >= floor(middle)")
    return (
        joined.groupBy("key")
        .agg(
            F.col("key")[group_col].alias(group_col),
            F.sum("n").alias("n"),
            F.sum("n_mass").alias("n_mass"),
            F.try_divide(F.sum(mass * F.col("n")), F.sum("n_mass")).alias("avg_mass"),
            F.avg(F.when(spans_median, mass)).alias("median_mass"),
            F.max(mass).alias("max_mass"),
            F.max_by("id", mass).alias("heaviest_id"),
        )
        .drop("key")
    )


def mass_quantiles(
    records: DataFrame,
    group_col: str = "fall",
    percents: Sequence[int] = PERCENTS,
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate percentiles of each group's `n` masses, with rank error up to n / `accuracy`."""
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        records.select(group_col, parse_double("mass").alias("mass"))
        .groupBy(group_col)
        .agg(
            F.count("mass").alias("n"),
            F.percentile_approx("mass", fractions, accuracy).alias("masses"),
        )
    )
    exploded = quantiles.select(
        group_col, "n", F.posexplode("masses").alias("i", "mass")
    )
    percent = F.lit(list(percents))[F.col("i")].cast("bigint")
    return exploded.select(group_col, percent.alias("pct"), "n", "mass")
