"""Convert a stream of upserts and deletes into value additions and retractions."""

import json
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordfall.operators.records.changes import DELETE

# Number of state rows that ids are hashed into. Fixed for the lifetime of a stream's checkpoint.
STATE_BUCKETS = 4096

# A JSON object mapping each id in a bucket to its latest [changed_at, update_id, value].
_STATE_SCHEMA = "latest string"

_MIN_INT64 = -(2**63)


def compute_value_transitions(
    changes: DataFrame, fields: list[str], buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Emit each id's latest `fields` (`sign` 1) and retract the values they replace (`sign` -1).

    Spark's keyed state tracks each id's latest change. Ids are hashed into `buckets` because one
    Python call costs as much as processing hundreds of ids; a batch touches only its own buckets.
    Deletes only retract. Stale changes, duplicates and changes with a null id produce no rows.
    """
    value_json = F.when(F.col("op") != DELETE, F.to_json(F.struct(*fields)))
    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', changed_at)"
    )
    projected = changes.dropna(subset="id").select(
        "id", epoch_micros.alias("changed_at"), "update_id", value_json.alias("value")
    )
    transitions = (
        projected.mapInArrow(_deduplicate_within_batches, projected.schema)
        .fillna(_MIN_INT64, ["changed_at", "update_id"])
        .withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state,
            "sign int, value string",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    value_struct = F.from_json("value", changes.select(*fields).schema)
    return transitions.select("sign", F.inline(F.array(value_struct)))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each id's latest change per Arrow batch, to reduce shuffle skew from hot keys."""
    for batch in batches:
        latest_first = batch.sort_by(
            [("changed_at", "descending"), ("update_id", "descending")]
        )
        yield latest_first.filter(
            ~latest_first["id"].to_pandas().duplicated().to_numpy()
        )


def _update_bucket_state(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = json.loads(state.get[0]) if state.exists else {}
    previous = {}
    for frame in frames:
        for key, changed_at, update_id, value, _ in frame.to_numpy().tolist():
            *stored_version, stored_value = latest.get(key, [None])
            if [changed_at, update_id] > stored_version:
                previous.setdefault(key, stored_value)
                latest[key] = changed_at, update_id, value
    if previous:
        state.update((json.dumps(latest, separators=(",", ":")),))
    changed = [
        (old, latest[key][2]) for key, old in previous.items() if old != latest[key][2]
    ]
    deltas = [
        delta
        for old, new in changed
        for delta in [(-1, old), (1, new)]
        if delta[1] is not None
    ]
    if deltas:
        yield pd.DataFrame(deltas, columns=["sign", "value"])
