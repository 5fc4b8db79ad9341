"""DDL schemas for records, locations and the input tables."""

from pyspark.sql.types import StructType

TEXT_FIELDS = ("id", "name", "recclass", "mass", "fall", "year", "reclat", "reclong")
RECORD_FIELDS = (*TEXT_FIELDS, "geolocation")

_TEXT_COLUMNS_DDL = ", ".join(f"{field} string" for field in TEXT_FIELDS)

RECORD_SCHEMA = (
    f"{_TEXT_COLUMNS_DDL}, geolocation struct<coordinates: array<double>, type: string>"
)
RECORD_TEXT_SCHEMA = (
    f"{_TEXT_COLUMNS_DDL}, geolocation struct<coordinates: array<string>, type: string>"
)
LOCATION_SCHEMA = "type string, longitude double, latitude double"

TABLE_SCHEMAS = {
    "corpus_lines": (
        "line_id bigint, file_id bigint, line_no bigint, genre string, "
        "written_at timestamp_ntz, line string"
    ),
    "text_uploads": "upload_id bigint, file_name string, arrived_at timestamp_ntz, content string",
    "meteorites": RECORD_SCHEMA,
    "meteorite_files": (
        "delivery_id bigint, file_name string, arrived_at timestamp_ntz, content string"
    ),
    "meteorite_updates": (
        f"update_id bigint, op string, changed_at timestamp_ntz, arrived_at timestamp_ntz, {RECORD_SCHEMA}"
    ),
    "extra_locations": f"location_id bigint, {LOCATION_SCHEMA}, added_at timestamp_ntz",
    "stations": "station_id bigint, name string, longitude double, latitude double",
}


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
