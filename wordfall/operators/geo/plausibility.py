"""Plausibility checks that compare a record's position with other records in the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.records import nested_position
from wordfall.functions.sphere import to_cartesian, haversine_km, mean_position
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.geo.points import POSITION_COLUMNS
from wordfall.operators.records.quality import repair_coordinates

# Trailing serial number that distinguishes finds from the same place, as in "Red Hill 012".
_SERIAL_NUMBER = r" \d+\z"


def shared_positions(points: DataFrame, min_ids: int = 10) -> DataFrame:
    """Return positions shared by at least `min_ids` distinct ids, ordered by descending id count.

    These are placeholders or camps rather than actual find locations, and they displace real
    neighbours from closest-pair results. Returns (lat, lon, n_ids, n_records).
    """
    counts = points.groupBy(*POSITION_COLUMNS).agg(
        F.count_distinct("id").alias("n_ids"), F.count("*").alias("n_records")
    )
    return counts.filter(F.col("n_ids") >= min_ids).orderBy(
        F.desc("n_ids"), *POSITION_COLUMNS
    )


def resolve_position_conflicts(
    records: DataFrame, max_distance_km: float = 50.0
) -> DataFrame:
    """Choose between a record's flat and nested positions when both are valid but disagree.

    `n_peers` counts the records with the same place name whose two positions agree. `flat_km` and
    `nested_km` are the distances to the centroid of those peers. `verdict` names the nearer
    position ('flat' or 'nested') if it is within `max_distance_km`, and is 'undecided' otherwise.
    """
    geo_lat, geo_lon = nested_position()
    repaired = repair_coordinates(records).select(
        "id",
        "name",
        "status",
        *POSITION_COLUMNS,
        geo_lat.alias("geo_lat"),
        geo_lon.alias("geo_lon"),
        F.regexp_replace("name", _SERIAL_NUMBER, "").alias("place"),
    )
    conflicts = materialize(repaired.filter("status = 'conflict'"))
    place_centroids = (
        repaired.filter("status = 'agree'")
        .withColumns(to_cartesian())
        .groupBy("place")
        .agg(F.count("*").alias("n_peers"), mean_position().alias("centre"))
    )
    distances = lookup_join(conflicts, place_centroids, ["place"], "left").select(
        "id",
        "name",
        F.zeroifnull("n_peers").alias("n_peers"),
        _distance_from_centre("lat", "lon").alias("flat_km"),
        _distance_from_centre("geo_lat", "geo_lon").alias("nested_km"),
    )
    flat_km = F.col("flat_km")
    nested_km = F.col("nested_km")
    verdict = (
        F.when((flat_km < nested_km) & (flat_km <= max_distance_km), "flat")
        .when((nested_km < flat_km) & (nested_km <= max_distance_km), "nested")
        .otherwise("undecided")
    )
    return distances.withColumn("verdict", verdict)


def _distance_from_centre(lat: str, lon: str) -> Column:
    """Return the distance to `centre` in km, rounded to the nearest metre.

    Further digits would depend on the summation order used to compute the centroid.
    """
    return F.round(haversine_km(lat, lon, "centre.lat", "centre.lon"), 3)
