"""Geospatial queries over the tables `meteorites`, `extra_locations` and `stations`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.functions.numbers import parse_double
from wordfall.jobs.merges import merge_locations
from wordfall.operators.geo import (
    closest,
    clusters,
    density,
    grid,
    nearest,
    plausibility,
    regions,
)
from wordfall.operators.geo import distance_tables as distances
from wordfall.operators.geo import locations as location_tables
from wordfall.operators.geo import points as point_tables
from wordfall.operators.geo.points import (
    sites,
    filter_valid_positions,
    select_valid_locations,
)
from wordfall.plans import sql
from wordfall.plans.inputs import catalog, open_store
from wordfall.sources.tables import read_table

POINTS_SQL = (
    f"SELECT id, name, lat, lon FROM {sql.typed_records()} WHERE lat + lon IS NOT NULL"
)


def points(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the id, name and position of each record with numeric coordinates."""
    return point_tables.points(catalog(spark, data_dir), strict)


LOCATIONS_SQL = f"""
    SELECT geolocation.type AS type, geo_lon AS longitude, geo_lat AS latitude
    FROM {sql.typed_records()} WHERE geo_lon IS NOT NULL AND geo_lat IS NOT NULL"""


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records' nested geolocations into (type, longitude, latitude) rows."""
    return location_tables.record_locations(catalog(spark, data_dir))


APPEND_LOCATIONS_SQL = f"""
    {LOCATIONS_SQL} UNION ALL VALUES {", ".join(map(str, location_tables.LANDMARKS))}"""


def append_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the catalog locations with the three predefined landmarks."""
    return location_tables.union_locations(catalog(spark, data_dir))


LOCATIONS_MERGE_SQL = f"""
    SELECT type, longitude, latitude,
           count(*) - count(location_id) AS n_catalog, count(location_id) AS n_extra
    FROM ({LOCATIONS_SQL} UNION ALL BY NAME SELECT * FROM extra_locations) GROUP BY ALL"""


def locations_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge user-submitted locations into the stored table of catalog locations."""
    extra_locations = read_table(spark, data_dir, "extra_locations")
    return merge_locations(
        open_store(spark, output), catalog(spark, data_dir), extra_locations
    )


SQL_DISTANCE_SQL = f"""
    SELECT id, name, if(a.lat + a.lon IS NULL, NULL, {sql.haversine_distance()}) AS distance
    FROM {sql.typed_records()} a, (SELECT 50.809::DOUBLE AS lat, 8.766::DOUBLE AS lon) b"""


def sql_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's distance to the first landmark using a registered SQL function."""
    _, lon, lat = location_tables.LANDMARKS[0]
    return point_tables.distances_to(catalog(spark, data_dir), lat, lon)


PAIR_DISTANCES_SQL = f"""
    WITH placed AS (SELECT station_id AS id, name, latitude AS lat, longitude AS lon FROM stations)
    SELECT a.id AS id1, a.name AS name1, b.id AS id2, b.name AS name2,
           if(isfinite(a.lat + a.lon + b.lat + b.lon), {sql.haversine_distance()}, NULL) AS distance
    FROM placed a JOIN placed b ON a.id < b.id"""


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between stations, with one row per unordered pair."""
    stations = read_table(spark, data_dir, "stations").selectExpr(
        "station_id AS id", "name", "latitude AS lat", "longitude AS lon"
    )
    pairs = distances.pair_distances(stations)
    return pairs.select("id1", "name1", "id2", "name2", "distance")


NAMESAKE_DISTANCES_SQL = f"""
    SELECT a.name, a.id AS id1, b.id AS id2, {sql.haversine_distance()} AS distance
    FROM {sql.FINDS} a JOIN {sql.FINDS} b ON a.name = b.name AND a.id < b.id"""


def namesake_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances between same-name records to distinguish duplicates from separate finds."""
    pairs = distances.pair_distances(
        filter_valid_positions(points(spark, data_dir)), block_by=["name"]
    )
    return pairs.select("name", "id1", "id2", "distance")


CLOSEST_PAIRS_SQL = f"""
    SELECT a.id AS id1, a.name AS name1, b.id AS id2, b.name AS name2, {sql.haversine_distance()} AS distance
    FROM ({POINTS_SQL}) a JOIN ({POINTS_SQL}) b ON a.id < b.id
    ORDER BY distance, id1, id2, name1 NULLS FIRST, name2 NULLS FIRST LIMIT 15"""


def closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 closest record pairs, using an exact search over the whole catalog."""
    return closest.closest_pairs(points(spark, data_dir))


SHARED_POSITIONS_SQL = f"""
    SELECT lat, lon, count(DISTINCT id) AS n_ids, count(*) AS n_records
    FROM ({POINTS_SQL}) GROUP BY ALL HAVING n_ids >= 10 ORDER BY n_ids DESC, lat, lon"""


def shared_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions shared by ten or more ids: likely placeholders or camps, not find sites."""
    return plausibility.shared_positions(points(spark, data_dir))


CONFLICT_VERDICTS_SQL = rf"""
    WITH placed AS (
        SELECT *, regexp_replace(name, ' \d+$', '') AS place,
               {{'lat': geo_lat, 'lon': geo_lon}} AS nested
        FROM {sql.FINDS} WHERE {sql.is_valid_position("geo_lat", "geo_lon")}),
    centres AS (
        SELECT place, n, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon
        FROM (
            SELECT place, count(*) AS n, sum(cos(radians(lat)) * cos(radians(lon))) AS x,
                   sum(cos(radians(lat)) * sin(radians(lon))) AS y, sum(sin(radians(lat))) AS z
            FROM placed WHERE NOT is_mismatch GROUP BY place))
    SELECT id, name, coalesce(n, 0) AS n_peers,
           if(n > 0, round({sql.haversine_distance()}, 3), NULL) AS flat_km,
           if(n > 0, round({sql.haversine_distance("nested")}, 3), NULL) AS nested_km,
           CASE WHEN flat_km < nested_km AND flat_km <= 50 THEN 'flat'
                WHEN nested_km < flat_km AND nested_km <= 50 THEN 'nested'
                ELSE 'undecided' END AS verdict
    FROM placed a LEFT JOIN centres b USING (place) WHERE is_mismatch"""


def conflict_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve position conflicts by proximity to other finds with the same place name."""
    return plausibility.resolve_position_conflicts(catalog(spark, data_dir))


CLOSEST_SITES_SQL = f"""
    SELECT lat1, lon1, lat2, lon2, a.n AS n1, b.n AS n2, distance
    FROM {sql.site_pairs(sql.SITES)} ORDER BY {sql.SITE_PAIR_ORDER} LIMIT 15"""


def closest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 closest pairs of distinct sites."""
    pairs = closest.find_closest_site_pairs(_load_site_counts(spark, data_dir))
    return pairs.select("lat1", "lon1", "lat2", "lon2", "n1", "n2", "distance")


_CLASS_SITES = f"""(
    SELECT *, count(*) OVER (PARTITION BY recclass) AS n_sites
    FROM (SELECT DISTINCT recclass, lat, lon FROM {sql.FINDS}))"""

CLOSEST_SITES_BY_CLASS_SQL = f"""
    SELECT a.recclass, a.n_sites, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
           {sql.haversine_distance()} AS distance
    FROM {_CLASS_SITES} a JOIN {_CLASS_SITES} b
      ON a.recclass IS NOT DISTINCT FROM b.recclass AND (a.lat, a.lon) < (b.lat, b.lon)
    QUALIFY row_number() OVER (PARTITION BY a.recclass ORDER BY {sql.SITE_PAIR_ORDER}) = 1"""


def closest_sites_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest site pair per class, to identify possible fragments of one meteorite."""
    return closest.find_closest_pair_per_group(
        sites(catalog(spark, data_dir), ["recclass"]), "recclass"
    )


SITES_WITHIN_RADIUS_SQL = f"""
    SELECT lat1, lon1, lat2, lon2, distance FROM {sql.site_pairs(sql.SITES)} WHERE distance <= 1"""


def sites_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site pairs that are at most 1 km apart."""
    return grid.find_pairs_within_radius(sites(catalog(spark, data_dir)))


NEAREST_SITE_SQL = f"""
    SELECT lat, lon, near[2] AS near_lat, near[3] AS near_lon, near[4] AS distance
    FROM (
        SELECT a.lat, a.lon, min([round({sql.haversine_distance()}, 9), b.lat, b.lon, {sql.haversine_distance()}])
                             FILTER (a.lat != b.lat OR a.lon != b.lon) AS near
        FROM {sql.SITES} a, {sql.SITES} b GROUP BY a.lat, a.lon)"""


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's nearest neighbor. Large distances indicate isolated finds."""
    return nearest.nearest_other_sites(sites(catalog(spark, data_dir)))


NEAREST_FINDS_SQL = f"""
    SELECT location_id,
           rank() OVER (PARTITION BY location_id ORDER BY round(distance, 9), lat, lon) AS pos,
           lat, lon, distance
    FROM (
        SELECT location_id, b.lat, b.lon, {sql.haversine_distance()} AS distance
        FROM {sql.valid_locations("extra_locations")} a, {sql.SITES} b)
    QUALIFY pos <= 3"""


def nearest_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest sites for each valid user-submitted location."""
    extra_locations = select_valid_locations(
        read_table(spark, data_dir, "extra_locations"), "location_id"
    )
    return nearest.nearest_sites(
        extra_locations, "location_id", sites(catalog(spark, data_dir))
    )


NEAREST_STATION_SQL = f"""
    SELECT a.lat, a.lon, a.n, station_id, if(station_id IS NULL, NULL, {sql.haversine_distance()}) AS distance
    FROM {sql.SITES} a LEFT JOIN {sql.valid_locations("stations")} b ON true
    QUALIFY row_number()
            OVER (PARTITION BY a.lat, a.lon ORDER BY round(distance, 9), station_id) = 1"""


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site to its nearest station."""
    stations = select_valid_locations(
        read_table(spark, data_dir, "stations"), "station_id"
    )
    return nearest.assign_to_nearest(
        _load_site_counts(spark, data_dir), stations, "station_id"
    )


STATION_CATCHMENTS_SQL = f"""
    SELECT station_id, count(caught.lat) AS n, count(*) FILTER (fall = 'Fell') AS n_fell,
           avg(grams) AS avg_mass
    FROM stations LEFT JOIN (
        SELECT station_id, a.lat, fall, grams
        FROM {sql.FINDS} a JOIN {sql.valid_locations("stations")} b ON {sql.haversine_distance()} <= 250
    ) caught USING (station_id)
    GROUP BY station_id"""


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean mass of the finds within 250 km of each station."""
    stations = read_table(spark, data_dir, "stations")
    return density.station_catchments(catalog(spark, data_dir), stations)


GRID_DENSITY_SQL = f"""
    SELECT least(floor(lat), 89)::BIGINT AS cell_lat,
           if(lon = 180, -180, floor(lon))::BIGINT AS cell_lon,
           count(*) AS n, count(DISTINCT (lat, lon)) AS n_sites,
           count(*) FILTER (fall = 'Fell') AS n_fell, avg(grams) AS avg_mass
    FROM {sql.FINDS} GROUP BY ALL"""


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate find counts, observed falls and mean mass by one-degree grid cell."""
    return density.grid_density(catalog(spark, data_dir))


def strewn_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into strewn fields using single linkage with a 1 km threshold."""
    return clusters.find_strewn_fields(_load_site_counts(spark, data_dir))


def strewn_field_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the center, radius, size and total mass of each strewn field with multiple sites."""
    site_totals = sites(
        catalog(spark, data_dir), n=F.count("*"), mass=F.sum(parse_double("mass"))
    )
    return clusters.profile_strewn_fields(site_totals)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by density, distinguishing core, border and noise points."""
    return clusters.density_clusters(sites(catalog(spark, data_dir)))


def site_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into 20 k-means regions, each with a centroid."""
    return regions.site_regions(sites(catalog(spark, data_dir)))


def approx_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of pairwise distances between sites."""
    return density.distance_histogram(sites(catalog(spark, data_dir)))


def _load_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites(catalog(spark, data_dir), n=F.count("*"))
