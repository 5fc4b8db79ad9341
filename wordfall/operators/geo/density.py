"""Spatial distribution of finds by grid cell, station catchment and pairwise distance."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.functions.numbers import parse_double
from wordfall.functions.records import FELL
from wordfall.functions.sphere import EARTH_RADIUS_KM, haversine_km
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import with_row_numbers
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.geo.grid import RadiusIndex
from wordfall.operators.geo.points import (
    POSITION_COLUMNS,
    sites,
    add_column_suffix,
    filter_valid_positions,
    select_valid_locations,
)
from wordfall.sources.tables import create_literal_df


def grid_density(records: DataFrame) -> DataFrame:
    """Count finds, sites and observed falls and compute the mean mass per one-degree cell.

    Cells are keyed by their south-west corner.
    """
    cell_lat = F.least(F.floor("lat"), F.lit(89)).alias("cell_lat")
    cell_lon = (
        F.when(F.col("lon") == 180, -180).otherwise(F.floor("lon")).alias("cell_lon")
    )
    by_cell = _aggregate_by_site(records).groupBy(cell_lat, cell_lon)
    n, n_fell, avg_mass = _merge_site_aggregates()
    return by_cell.agg(n, F.count("*").alias("n_sites"), n_fell, avg_mass)


def station_catchments(
    records: DataFrame, stations: DataFrame, radius_km: float = 250.0
) -> DataFrame:
    """Count finds and observed falls and compute mean mass within `radius_km` of each station."""
    index = RadiusIndex(materialize(_aggregate_by_site(records)), radius_km)
    matches = index.join(select_valid_locations(stations, "station_id"))
    station_stats = matches.groupBy(F.col("station_id2").alias("station_id")).agg(
        *_merge_site_aggregates("1")
    )
    all_stations = stations.select("station_id").join(
        station_stats, "station_id", "left"
    )
    return all_stations.fillna(0, ["n", "n_fell"])


def summarize_nearby_sites(locations: DataFrame, index: RadiusIndex) -> DataFrame:
    """Return `n_sites` within the index's radius and their minimum `distance` per `location_id`."""
    positions = locations.selectExpr(
        "location_id", "latitude AS lat", "longitude AS lon"
    )
    nearby_stats = (
        index.join(
            filter_valid_positions(positions).select(*POSITION_COLUMNS).distinct()
        )
        .groupBy(F.col("lat2").alias("lat"), F.col("lon2").alias("lon"))
        .agg(F.count("*").alias("n_sites"), F.min("distance").alias("distance"))
    )
    return (
        lookup_join(positions, nearby_stats, POSITION_COLUMNS, "left")
        .drop(*POSITION_COLUMNS)
        .fillna(0, ["n_sites"])
    )


def distance_histogram(
    sites: DataFrame, bin_km: int = 1000, min_pairs: int = 2_000_000
) -> DataFrame:
    """Estimate the `share` of all `n_pairs` site pairs in each distance bin starting at `from_km`.

    Pairs are sampled by ordering the sites pseudo-randomly and pairing each with just enough
    successors, wrapping around, to reach `min_pairs`. Every site therefore has equal weight, and a
    share's standard error is at most 0.5 / sqrt(min_pairs). The result is exact if there are fewer
    than `min_pairs` pairs in total.
    """
    sites = materialize(sites.select(*POSITION_COLUMNS))
    n_sites = sites.count()
    numbered_sites = with_row_numbers(
        sites, [F.xxhash64(*POSITION_COLUMNS), *POSITION_COLUMNS], "seat"
    )
    max_offset = max(1, min(math.ceil(min_pairs / max(n_sites, 1)), n_sites // 2))
    left = (
        add_column_suffix(numbered_sites, "1")
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(max_offset))))
        # Avoid double-counting pairs at an offset of exactly n_sites / 2.
        .filter(f"2 * ahead < {n_sites} OR (2 * ahead = {n_sites} AND seat1 <= ahead)")
        .withColumn(
            "seat2", (F.col("seat1") + F.col("ahead") - 1) % max(n_sites, 1) + 1
        )
    )
    distance = haversine_km("lat1", "lon1", "lat2", "lon2")
    bins = left.join(add_column_suffix(numbered_sites, "2"), "seat2").groupBy(
        F.floor(distance / bin_km)
    )
    counts = dict(bins.count().collect())

    n_pairs = n_sites * (n_sites - 1) // 2
    n_sampled = max(sum(counts.values()), 1)
    n_bins = math.floor(math.pi * EARTH_RADIUS_KM / bin_km) + 1
    rows = [(i * bin_km, n_pairs, counts.get(i, 0) / n_sampled) for i in range(n_bins)]
    return create_literal_df(
        sites.sparkSession, rows, "from_km bigint, n_pairs bigint, share double"
    )


def _aggregate_by_site(records: DataFrame) -> DataFrame:
    return sites(
        records.withColumn("mass", parse_double("mass")),
        n=F.count("*"),
        n_fell=F.count_if(F.col("fall") == FELL),
        n_mass=F.count("mass"),
        mass=F.sum("mass"),
    )


def _merge_site_aggregates(suffix: str = "") -> list[Column]:
    return [
        total(f"n{suffix}").alias("n"),
        total(f"n_fell{suffix}").alias("n_fell"),
        F.try_divide(F.sum(f"mass{suffix}"), F.sum(f"n_mass{suffix}")).alias(
            "avg_mass"
        ),
    ]
