"""Schema inference and field profiling for valid JSON files with no declared schema.

Each file is reduced to counts by field and JSON value kind, which Spark then merges. Spark's
built-in inference provides no counts, treats "" as null and accepts malformed files.
"""

import json
from collections import defaultdict
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join

_FIELD_COUNTS_TYPE = (
    "array<struct<path: array<string>, depth: int, kind: string, n: bigint>>"
)
_FIELD_COUNTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.list_(pa.string()),
            "depth": pa.int32(),
            "kind": pa.string(),
            "n": pa.int64(),
        }
    )
)
_JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    type(None): "null",
}
_NUMERIC_KINDS = ["integer", "fraction"]
_FIELD_COUNTS_PER_CHUNK = 100


def count_json_fields(valid_files: DataFrame) -> DataFrame:
    """Replace each file's `content` with one row per (path, depth, kind) and its record count `n`.

    `path` lists the nested field names. `depth` is the array nesting level: 0 for the field's own
    value, 1 for its elements, and so on. An empty array is treated as containing a null. Objects
    inside arrays are not traversed.
    """
    field_counts = F.inline(
        F.arrow_udf(_count_fields_per_file, _FIELD_COUNTS_TYPE)("content")
    )
    return valid_files.select("*", field_counts).drop("content")


def infer_schema(valid_files: DataFrame) -> DataFrame:
    """Infer a schema that fits all records, as one (path, data_type) row per leaf field.

    Arrays are leaves. All-null and mixed-type fields are string leaves, even if some values are
    objects. Leaves with the same dotted path, such as "a.b" and "b" nested in "a", are merged.
    """
    kinds = count_json_fields(valid_files.select("content")).select(
        "path", "depth", "kind"
    )
    kinds = materialize(kinds.distinct())
    leaves = materialize(
        _infer_field_types(kinds).filter("depth > 0 OR type != 'object'").select("path")
    )
    leaf_kinds = kinds.join(leaves, "path").join(
        _find_paths_under_leaves(leaves), "path", "left_anti"
    )
    depth = F.col("depth")
    item_type = F.replace("type", F.lit("object"), F.lit("string"))
    data_type = F.concat(
        F.repeat(F.lit("array<"), depth), item_type, F.repeat(F.lit(">"), depth)
    )
    flattened = leaf_kinds.withColumn("path", F.array_join("path", "."))
    return _infer_field_types(flattened).select("path", data_type.alias("data_type"))


def schema_leaves(schema: StructType) -> list[tuple[str, str]]:
    """Flatten a Spark-inferred schema into the (path, data_type) format of `infer_schema`."""
    leaves = {}
    stack = [(field.name, field.dataType) for field in schema]
    while stack:
        path, data_type = stack.pop()
        if isinstance(data_type, StructType):
            stack += [(f"{path}.{field.name}", field.dataType) for field in data_type]
        elif (
            leaves.setdefault(path, data_type.simpleString())
            != data_type.simpleString()
        ):
            leaves[path] = "string"
    return sorted(leaves.items())


def schema_drift(valid_files: DataFrame) -> DataFrame:
    """Count records and files by `arrived_at` month, leaf path and value kind.

    Arrays and explicit nulls are leaves. Files are identified by `delivery_id`.
    """
    kind = F.when(F.col("kind").isin(_NUMERIC_KINDS), "number").otherwise(F.col("kind"))
    return (
        count_json_fields(valid_files.select("delivery_id", "arrived_at", "content"))
        .filter("depth = 0 AND kind != 'object'")
        .groupBy(
            F.trunc("arrived_at", "month").alias("arrival_month"),
            F.array_join("path", ".").alias("path"),
            kind.alias("kind"),
        )
        .agg(
            F.sum("n").alias("n_records"),
            F.count_distinct("delivery_id").alias("n_files"),
        )
    )


def _infer_field_types(kinds: DataFrame) -> DataFrame:
    """Infer each path's `type` from the lowest `depth` whose merged type is not an array."""
    merged_type = _merged_type(F.collect_set(F.nullif("kind", F.lit("null")))).alias(
        "type"
    )
    types_by_depth = (
        kinds.groupBy("path", "depth").agg(merged_type).filter("type != 'array'")
    )
    return types_by_depth.groupBy("path").agg(
        F.min("depth").alias("depth"), F.min_by("type", "depth").alias("type")
    )


def _merged_type(kinds: Column) -> Column:
    def contains_only(*allowed: str) -> Column:
        return F.size(F.array_except(kinds, F.lit(list(allowed)))) == 0

    return (
        F.when(F.size(kinds) == 0, "string")
        .when(contains_only("integer"), "bigint")
        .when(contains_only(*_NUMERIC_KINDS), "double")
        .when(F.size(kinds) == 1, kinds[0])
        .otherwise("string")
    )


def _find_paths_under_leaves(leaves: DataFrame) -> DataFrame:
    """Return the paths nested under a field that is itself a leaf."""
    ancestors = F.transform("path", lambda _, i: F.slice("path", 1, i))
    return lookup_join(
        leaves.select("path", F.explode(ancestors).alias("ancestor")),
        leaves.select(F.col("path").alias("ancestor")),
        ["ancestor"],
        "left_semi",
    )


def _count_fields_per_file(contents: pa.Array) -> pa.Array:
    """Count fields, converting one file at a time to Python while the batch stays in Arrow."""
    field_counts = (
        pa.array(
            [_count_record_fields(json.loads(text.as_py()))], _FIELD_COUNTS_ARROW_TYPE
        )
        for text in contents
    )
    chunks = [pa.array([], _FIELD_COUNTS_ARROW_TYPE)]
    while chunk := list(islice(field_counts, _FIELD_COUNTS_PER_CHUNK)):
        chunks.append(pa.concat_arrays(chunk))
    return pa.concat_arrays(chunks)


def _count_record_fields(records: list[dict]) -> list[dict]:
    # Count a record only once across fields that share a dotted path, and only once
    # across integer and fractional values.
    field_counts, seen_by_key = [], defaultdict(set)
    stack = _extract_fields(list(enumerate(records)), [])
    while stack:
        path, depth, values = stack.pop()
        by_kind = defaultdict(list)
        for entry in values:
            by_kind[type(entry[1])].append(entry)
        for kind, entries in by_kind.items():
            seen = seen_by_key[".".join(path), depth, float if kind is int else kind]
            unseen = {record_index for record_index, _ in entries} - seen
            seen |= unseen
            field_counts.append(
                {
                    "path": path,
                    "depth": depth,
                    "kind": _JSON_KINDS[kind],
                    "n": len(unseen),
                }
            )
        if list in by_kind:
            items = [
                (record_index, item)
                for record_index, array in by_kind[list]
                for item in array or [None]
            ]
            stack.append((path, depth + 1, items))
        if dict in by_kind and depth == 0:
            stack += _extract_fields(by_kind[dict], path)
    return field_counts


def _extract_fields(
    objects: list[tuple[int, dict]], path: list[str]
) -> list[tuple[list, int, list]]:
    """Return (path, depth 0, values) per field, pairing each value with its record index."""
    fields = defaultdict(list)
    for record_index, members in objects:
        for name, value in members.items():
            fields[name].append((record_index, value))
    # A JSON escape can encode an unpaired surrogate, which is not valid in a Spark string.
    return [
        ([*path, name.encode(errors="replace").decode()], 0, fields[name])
        for name in fields
    ]
