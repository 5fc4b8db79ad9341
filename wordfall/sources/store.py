"""Parquet result tables with atomic multi-table commits.

Every write goes to a new folder `<store>/<table>/<version>-<random>`. A job's writes become
visible together when it commits a small manifest listing each table's current folders. A job that
fails before committing leaves the previous results intact, and its partial output is never read.

Only one `TableStore` instance may write to a folder at a time, though several streams may share
it. Detecting a concurrent writer requires atomic renames, which object stores do not provide.
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordfall.sources.file_system import Folder
from wordfall.sources.schemas import to_struct_type
from wordfall.sources.tables import create_literal_df

# Number of upserts a table accumulates before they are compacted into one folder.
UPSERTS_PER_COMPACTION = 16

# Tiered compaction: this many folders of one generation are merged into one of the next.
APPENDS_PER_COMPACTION = 16

_MANIFESTS = "_manifests"
_VERSION = "_version"


class TableStore:
    """The tables under one folder of a shared file system, as of the latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = Folder(spark, self.folder)
        self._manifest = {"version": 0, "notes": {}, "tables": {}}
        self._draft = None
        self._committing = threading.RLock()
        self._written = set()
        if manifest_path := self._latest_manifest():
            self._manifest = json.loads(self._files.read(manifest_path))

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def note(self, key: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as the id of the last batch applied."""
        return self._manifest["notes"].get(key, default)

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folders. After upserts they also hold superseded `_version`s."""
        return [f"{self.folder}/{part}" for part in self._table(name)["parts"]]

    def read(
        self, name: str, only: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read a table's committed rows. `only` filters keys before deduplication by version."""
        table = self._table(name)
        rows = self._scan(table["schema"], table["parts"])
        rows = only(rows) if only else rows
        if table["keys"] and len(table["parts"]) > 1:
            rows = _get_latest_per_key(rows, table["keys"])
        return rows.drop(_VERSION)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in its own commit and return the written rows."""
        with self.commit():
            return self.replace(name, rows)

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[None]:
        """Atomically commit the block's writes and the `notes` metadata when the block succeeds."""
        with self._committing:
            if self._draft is not None:
                raise RuntimeError("Commits cannot be nested")
            self._draft = copy.deepcopy(self._manifest)
            try:
                self._draft["version"] += 1
                self._draft["notes"].update(notes)
                yield
                self._make_current(self._draft)
            finally:
                self._draft = None

    def declare(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        schema = to_struct_type(schema)
        self._tables().setdefault(
            name, {"schema": schema.jsonValue(), "keys": [], "parts": []}
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `rows` and return the written rows."""
        return self._write(name, rows, kept=[], partition_by=partition_by)

    def append(
        self, name: str, rows: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `rows` to a table and return the written rows. Each folder is sorted by `sort_by`.

        Folders of the same generation are compacted together, so both the folder count and the
        write amplification grow only logarithmically with the number of appends.
        """
        generations = self._tables().get(name, {}).get("generations", [])
        n = APPENDS_PER_COMPACTION
        while len(generations) >= n and generations[-n] == generations[-1]:
            parts = self._draft_parts(name)
            compacted = self._scan(self._tables()[name]["schema"], parts[-n:])
            compacted = (
                compacted.sort(*sort_by) if sort_by else compacted.hint("rebalance")
            )
            self._write(name, compacted, kept=parts[:-n])
            generations = [*generations[:-n], generations[-1] + 1]
        rows = rows.sort(*sort_by) if sort_by else rows
        written = self._write(name, rows, kept=self._draft_parts(name))
        self._tables()[name]["generations"] = [*generations, 0]
        return written

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `rows`, which must be unique on `keys`, and return the written rows.

        Uses merge-on-read: only changed rows are written, and reads select each key's latest
        version. The table is compacted automatically and must only be written through upserts.
        """
        rows = rows.withColumn(
            _VERSION, F.lit(self._manifest["version"] + 1).cast("bigint")
        )
        if len(self._draft_parts(name)) >= UPSERTS_PER_COMPACTION:
            versions = self._scan(rows.schema.jsonValue(), self._draft_parts(name))
            self._write(name, _get_latest_per_key(versions, keys), kept=[])
        return self._write(name, rows, self._draft_parts(name), keys=keys).drop(
            _VERSION
        )

    def _make_current(self, manifest: dict) -> None:
        if self._latest_manifest() >= _get_manifest_path(manifest):
            raise RuntimeError(
                f"Another job has committed to {self.folder} in the meantime"
            )
        self._files.add(_get_manifest_path(manifest), json.dumps(manifest))
        self._written.add(_get_manifest_path(manifest))
        previous, self._manifest = self._manifest, manifest
        # Clean up only files this instance wrote, retaining them for one extra commit for readers.
        for stale_path in (
            self._written
            - _get_referenced_files(previous)
            - _get_referenced_files(manifest)
        ):
            self._files.remove(stale_path)
            self._written.remove(stale_path)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        kept: list[str],
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        tables = self._tables()
        schema = rows.schema.jsonValue()
        if kept and set(rows.columns) != set(
            StructType.fromJson(tables[name]["schema"]).names
        ):
            raise ValueError(
                f"The table {name!r} does not have the columns {rows.columns}"
            )
        part = f"{name}/{self._draft['version']:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.folder}/{part}")
        self._written.add(part)
        tables[name] = {"schema": schema, "keys": list(keys), "parts": [*kept, part]}
        return self._scan(schema, [part])

    def _scan(self, schema: dict, parts: list[str]) -> DataFrame:
        struct = StructType.fromJson(schema)
        if not parts:
            return create_literal_df(self.spark, [], struct)
        paths = [f"{self.folder}/{part}" for part in parts]
        return self.spark.read.schema(struct).parquet(*paths)

    def _latest_manifest(self) -> str:
        names = [
            name for name in self._files.names(_MANIFESTS) if name.endswith(".json")
        ]
        return f"{_MANIFESTS}/{max(names)}" if names else ""

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"{self.folder} has no committed table named {name!r}")
        return self._manifest["tables"][name]

    def _tables(self) -> dict:
        if self._draft is None:
            raise RuntimeError(
                "Tables can only be written inside `with store.commit():`"
            )
        return self._draft["tables"]

    def _draft_parts(self, name: str) -> list[str]:
        return self._tables().get(name, {}).get("parts", [])


def _get_manifest_path(manifest: dict) -> str:
    return f"{_MANIFESTS}/{manifest['version']:010d}.json"


def _get_referenced_files(manifest: dict) -> set[str]:
    parts = {part for table in manifest["tables"].values() for part in table["parts"]}
    return {_get_manifest_path(manifest), *parts}


def _get_latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = [
        F.max_by(name, _VERSION).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)
