"""Queries over the tables `meteorites`, `meteorite_updates` and `meteorite_files`."""

from pyspark.sql import DataFrame, SparkSession

from wordfall.functions.records import nested_position
from wordfall.jobs.merges import merge_catalog_updates, merge_history
from wordfall.jobs.validation import publish_validated
from wordfall.operators.records import json_fields, quality, summaries
from wordfall.operators.records.consolidation import consolidate
from wordfall.operators.records.deliveries import filter_valid_files
from wordfall.plans import sql
from wordfall.plans.inputs import catalog, open_store
from wordfall.sources.schemas import RECORD_FIELDS, TEXT_FIELDS
from wordfall.sources.tables import ensure_min_partitions, read_table

AVERAGE_MASS_SQL = f"""
    SELECT avg(grams) AS avg_mass, count(grams) AS n_values,
           count(mass) - count(grams) AS n_malformed
    FROM {sql.typed_records()}"""


def average_mass(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Compute the mean mass of all records and count the malformed mass values."""
    return summaries.average_mass(catalog(spark, data_dir), strict)


FALL_COUNTS_SQL = """
    SELECT fall, count(*) AS n FROM meteorites GROUP BY fall ORDER BY n DESC, fall NULLS FIRST"""


def fall_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each fall category, ordered by descending count."""
    return summaries.category_counts(catalog(spark, data_dir), "fall")


DECADE_SUMMARY_SQL = rf"""
    SELECT ['decade_fall', 'decade', NULL, 'total'][grouping(decade, fall) + 1] AS grain,
           decade, fall, count(*) AS n, avg(grams) AS avg_mass,
           count(*) FILTER ({sql.IS_MISSING_COORDINATES}) AS n_missing
    FROM (
        SELECT *, try_cast(regexp_extract(year, '^\d\d\d\d') AS BIGINT) // 10 * 10 AS decade
        FROM {sql.typed_records()})
    GROUP BY ROLLUP (decade, fall)"""


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record counts, mean mass and missing-coordinate counts by decade and fall."""
    return summaries.decade_summary(catalog(spark, data_dir))


CLASS_MASS_STATISTICS_SQL = f"""
    SELECT recclass, count(*) AS n, count(grams) AS n_mass, avg(grams) AS avg_mass,
           median(grams) AS median_mass, max(grams) AS max_mass,
           min(id) FILTER (grams = heaviest) AS heaviest_id
    FROM (SELECT *, max(grams) OVER (PARTITION BY recclass) AS heaviest FROM {sql.typed_records()})
    GROUP BY recclass"""


def class_mass_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and maximum mass per class, with the heaviest record's id."""
    return summaries.mass_statistics(catalog(spark, data_dir), "recclass")


def approx_mass_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate mass percentiles for each fall category."""
    return summaries.mass_quantiles(catalog(spark, data_dir), "fall")


MISSING_COORDINATES_SQL = f"""
    SELECT id, name, fall, year FROM meteorites WHERE {sql.IS_MISSING_COORDINATES}
    ORDER BY year NULLS FIRST, id NULLS FIRST, name NULLS FIRST, fall NULLS FIRST"""


def missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records without nested coordinates, ordered by year."""
    return quality.missing_coordinates(catalog(spark, data_dir))


MISSING_COORDINATES_PREVIEW_SQL = f"""
    SELECT row_number() OVER () AS pos, * FROM ({MISSING_COORDINATES_SQL} LIMIT 20)"""


def missing_coordinates_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records without nested coordinates, ordered by year."""
    return quality.missing_coordinates_page(catalog(spark, data_dir))


COORDINATE_MISMATCHES_SQL = f"""
    SELECT id, name, lat AS reclat, lon AS reclong, geo_lat, geo_lon
    FROM {sql.typed_records()} WHERE is_mismatch"""


def coordinate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose flat and nested coordinates differ by more than 0.1 degrees."""
    return quality.coordinate_mismatches(catalog(spark, data_dir))


MISMATCH_CAUSES_SQL = f"""
    SELECT id, name,
           CASE WHEN (lat = 0 AND lon = 0) OR (geo_lat = 0 AND geo_lon = 0) THEN 'placeholder'
                WHEN {sql.positions_match("geo_lat", "geo_lon + 360")} THEN 'wrap'
                WHEN {sql.positions_match("geo_lat", "geo_lon - 360")} THEN 'wrap'
                WHEN {sql.positions_match("geo_lon", "geo_lat")} THEN 'swapped'
                WHEN {sql.positions_match("-geo_lat", "geo_lon")} THEN 'lat_sign'
                WHEN {sql.positions_match("geo_lat", "-geo_lon")} THEN 'lon_sign'
                ELSE 'drift' END AS cause,
           abs(lat - geo_lat) AS lat_gap, abs(lon - geo_lon) AS lon_gap
    FROM {sql.typed_records()} WHERE is_mismatch"""


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each coordinate mismatch by its likely cause."""
    return quality.classify_mismatches(catalog(spark, data_dir))


COORDINATE_REPAIR_SQL = f"""
    SELECT id, name,
           CASE WHEN has_flat THEN r.lat WHEN has_nested THEN geo_lat END AS lat,
           CASE WHEN has_flat THEN r.lon WHEN has_nested THEN geo_lon END AS lon,
           CASE WHEN has_flat AND has_nested THEN if(is_mismatch, 'conflict', 'agree')
                WHEN has_flat THEN 'flat_only' WHEN has_nested THEN 'nested_only'
                ELSE 'none' END AS status
    FROM (
        SELECT *, {sql.is_valid_position()} AS has_flat, {sql.is_valid_position("geo_lat", "geo_lon")} AS has_nested
        FROM {sql.typed_records()}) r"""


def coordinate_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the catalog with one resolved position per record and report each position's source."""
    repaired = quality.repair_coordinates(catalog(spark, data_dir))
    stored = open_store(spark, output).publish("repaired_catalog", repaired)
    return stored.select("id", "name", "lat", "lon", "status")


RECORD_VALIDATION_SQL = f"""
    SELECT id, name, concat_ws(',',
        if(id IS NULL, 'no_id', NULL),
        if(mass IS NOT NULL AND (grams IS NULL OR grams < 0), 'bad_mass', NULL),
        if(fall NOT IN ('Fell', 'Found'), 'bad_fall', NULL),
        if(reclat IS NOT NULL AND (lat IS NULL OR abs(lat) > 90)
           OR reclong IS NOT NULL AND (lon IS NULL OR abs(lon) > 180), 'bad_position', NULL),
        if({sql.IS_MISSING_COORDINATES}, 'no_coordinates', NULL),
        if(is_mismatch, 'mismatch', NULL)) AS reasons
    FROM {sql.typed_records()} WHERE reasons != ''"""


def record_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid records, then return the quarantined invalid ones with their failure reasons."""
    quarantined = publish_validated(open_store(spark, output), catalog(spark, data_dir))
    return quarantined.select("id", "name", "reasons")


FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null,
           coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS n_empty,
           count(v) AS n_distinct,
           coalesce(sum(n) FILTER ({sql.parse_double("v")} IS NOT NULL), 0)::BIGINT AS n_numbers,
           max(length(v)) AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_n
    FROM (SELECT {field} AS v, count(*) AS n FROM meteorites GROUP BY v)"""
    for field in TEXT_FIELDS
)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text field: null, empty, distinct and numeric counts, and the mode."""
    return quality.field_profile(ensure_min_partitions(catalog(spark, data_dir)))


_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{field}]) > 1, '{field}', NULL)" for field in RECORD_FIELDS
)

DUPLICATE_IDS_SQL = f"""
    SELECT id, count(*) AS n_rows, count(DISTINCT m) AS n_versions,
           concat_ws(',', {_DIFFERING_FIELDS}) AS differing
    FROM meteorites m WHERE id IS NOT NULL GROUP BY id HAVING n_rows > 1"""


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids, distinguishing exact duplicates from conflicting versions."""
    return quality.duplicate_ids(catalog(spark, data_dir))


CATALOG_UPSERT_SQL = f"""
    SELECT {", ".join(TEXT_FIELDS)},
           geolocation.coordinates[1] AS geo_lon, geolocation.coordinates[2] AS geo_lat, update_id
    FROM (
        SELECT * FROM meteorites ANTI JOIN meteorite_updates USING (id)
        UNION ALL BY NAME SELECT * FROM {sql.LATEST_CHANGES} WHERE op != 'delete')"""


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each month's upserts and deletes into the stored catalog."""
    updates = read_table(spark, data_dir, "meteorite_updates")
    merged = merge_catalog_updates(
        open_store(spark, output), catalog(spark, data_dir), updates
    )
    lat, lon = nested_position()
    return merged.select(
        *TEXT_FIELDS, lon.alias("geo_lon"), lat.alias("geo_lat"), "update_id"
    )


CATALOG_HISTORY_SQL = f"""
    WITH changes AS (SELECT DISTINCT * FROM meteorite_updates WHERE id IS NOT NULL),
    versions AS (
        SELECT *, lead({{'time': changed_at, 'op': op}})
                      OVER (PARTITION BY id ORDER BY changed_at, update_id) AS successor
        FROM changes QUALIFY op != 'delete'
        UNION ALL BY NAME
        SELECT * FROM meteorites LEFT JOIN (
            SELECT id, first({{'time': changed_at, 'op': op}} ORDER BY changed_at, update_id)
                           AS successor
            FROM changes GROUP BY id) USING (id))
    SELECT id, update_id, changed_at AS valid_from, successor.time AS valid_to,
           CASE WHEN successor IS NULL THEN 'current'
                WHEN successor.op = 'delete' THEN 'deleted' ELSE 'replaced' END AS status,
           {", ".join(TEXT_FIELDS[1:])}
    FROM versions"""


def catalog_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each record with its validity interval (SCD Type 2)."""
    updates = read_table(spark, data_dir, "meteorite_updates")
    versions = merge_history(
        open_store(spark, output), catalog(spark, data_dir), updates
    )
    return versions.select(
        "id", "update_id", "valid_from", "valid_to", "status", *TEXT_FIELDS[1:]
    )


def catalog_consolidation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one canonical record per find in `finds` and the id-to-find mapping in `find_ids`."""
    store = open_store(spark, output)
    resolved = consolidate(catalog(spark, data_dir))
    with store.commit():
        store.replace("finds", resolved.finds)
        store.replace("find_ids", resolved.ids)
    return store.read("finds").drop("geolocation")


SCHEMA_DRIFT_SQL = f"""
    SELECT date_trunc('month', arrived_at)::DATE AS arrival_month, path,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
                ELSE 'number' END AS kind,
           count(*) AS n_records, count(DISTINCT delivery_id) AS n_files
    FROM {sql.JSON_VALUES} WHERE type != 'OBJECT' AND path NOT LIKE '%[%' GROUP BY ALL"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field paths and value types in the delivered JSON files by arrival month."""
    files = ensure_min_partitions(read_table(spark, data_dir, "meteorite_files"))
    return json_fields.schema_drift(filter_valid_files(files))
