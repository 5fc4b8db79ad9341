"""Input tables for the distance operators. Positions are stored in the columns `lat` and `lon`.

A *point* is a record with a numeric position. A *site* is a distinct valid position, so all
records at a placeholder or a camp are deduplicated to at most one site.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.records import flat_position
from wordfall.functions.sphere import is_usable, register_haversine
from wordfall.operators.common.lineage import materialize, with_columns_evaluated_once
from wordfall.operators.common.ranking import top_per_group

POSITION_COLUMNS = ("lat", "lon")


def with_position(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `reclat` and `reclong` into `lat` and `lon`, keeping records where both are numeric.

    If `strict`, a malformed coordinate fails the job instead of dropping its record.
    """
    if not strict:
        records = records.filter(
            F.col("reclat").isNotNull() & F.col("reclong").isNotNull()
        )
    return with_columns_evaluated_once(
        records, **flat_position(strict)._asdict()
    ).dropna(subset=POSITION_COLUMNS)


def points(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return (id, name, lat, lon) per record with a numeric position. Ranges are not validated."""
    return with_position(records, strict).select("id", "name", *POSITION_COLUMNS)


def filter_valid_positions(df: DataFrame) -> DataFrame:
    """Keep rows whose position is in range and is not the placeholder (0, 0)."""
    return df.filter(is_usable(F.col("lat"), F.col("lon")))


def select_valid_locations(locations: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and the position (lat, lon) of rows with a valid (latitude, longitude)."""
    return filter_valid_positions(
        locations.selectExpr(*columns, "latitude AS lat", "longitude AS lon")
    )


def sites(
    records: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per site and `by` group, with optional `aggregates` over its records."""
    valid_records = filter_valid_positions(with_position(records))
    if not aggregates:
        return valid_records.select(*by, *POSITION_COLUMNS).distinct()
    return valid_records.groupBy(*by, *POSITION_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def limit_pole_duplicates(
    sites: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep at most `limit` sites per pole and `by` group, preferring the smallest longitudes.

    Sites at a pole are the same point with different longitudes. They tie on every distance and
    ties are broken by the smaller longitude, so the dropped sites cannot appear in a ranking that
    includes at most `limit` of them. `sites` must be materialized.
    """
    at_pole = F.abs("lat") == 90
    if sites.filter(at_pole).count() <= limit:
        return sites
    top_pole_sites = top_per_group(
        sites.filter(at_pole), [*by, "lat"], ["lon"], limit
    ).drop("pos")
    return materialize(sites.filter(~at_pole).unionByName(top_pole_sites))


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append `suffix` to every column name not in `exclude`, to identify one side of a pair."""
    return df.toDF(*(name if name in exclude else name + suffix for name in df.columns))


def distances_to(records: DataFrame, lat: float, lon: float) -> DataFrame:
    """Compute each record's distance to (`lat`, `lon`) using the SQL function `haversine`."""
    spark = records.sparkSession
    register_haversine(spark)
    return spark.sql(
        "SELECT id, name, haversine(lat, lon, :lat, :lon) AS distance FROM {records}",
        args={"lat": lat, "lon": lon},
        records=with_columns_evaluated_once(records, **flat_position()._asdict()),
    )
