"""Build location DataFrames (type, longitude, latitude), where only `type` is nullable."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordfall.functions.records import nested_position
from wordfall.sources.schemas import LOCATION_SCHEMA
from wordfall.sources.tables import create_literal_df

LOCATION_KEY = ("type", "longitude", "latitude")

# Default extra locations for `union_locations`: three European cities.
LANDMARKS = (
    ("Point", 8.766, 50.809),
    ("Point", 13.405, 52.520),
    ("Point", -0.127, 51.507),
)


def as_locations(df: DataFrame) -> DataFrame:
    """Cast a DataFrame to the location schema and drop rows with a null coordinate."""
    columns = [
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(LOCATION_SCHEMA)
    ]
    return df.select(*columns).filter("longitude IS NOT NULL AND latitude IS NOT NULL")


def record_locations(records: DataFrame) -> DataFrame:
    """Extract locations from records with both nested coordinates. Ranges are not validated."""
    lat, lon = nested_position()
    return as_locations(
        records.select(
            "geolocation.type", lon.alias("longitude"), lat.alias("latitude")
        )
    )


def union_locations(
    records: DataFrame, extra: DataFrame | Iterable[Sequence] = LANDMARKS
) -> DataFrame:
    """Union the records' locations with `extra` (a DataFrame or rows), without deduplicating."""
    if not isinstance(extra, DataFrame):
        extra = create_literal_df(records.sparkSession, extra, LOCATION_SCHEMA)
    return record_locations(records).unionByName(as_locations(extra))
