"""Restartable upserts on plain Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tallyworth.functions.dates import month_index
from tallyworth.operators.joins import lookup
from tallyworth.schemas import schema_of
from tallyworth.sinks.commit_log import Commit, CommitLog, Layer
from tallyworth.sinks.small_files import SmallFileStore
from tallyworth.workspace import get_shuffle_partitions

# `_replaces` marks a row that supersedes older rows with its key. `_removed` marks a tombstone.
_METADATA_SCHEMA = schema_of(
    _version=LongType(), _replaces=BooleanType(), _removed=BooleanType()
)


class KeyedTable:
    """A merge-on-read table with atomic upserts by key.

    Each change is written as a new layer, so write cost scales with the change rather than the
    table. A layer becomes visible only once a commit file references it, so readers never see an
    interrupted write. Once `merge_after` recent layers are of similar size they are compacted, so
    a row is rewritten only about once each time the table doubles in size. Data files are never
    deleted, so earlier versions remain available for time travel.

    Layers are partitioned by a hash of `bucket_by` (all keys by default) or, if `by_month` is set,
    by the month of that key column. Key lookups use partition pruning. For a new table, `buckets`
    defaults to the session's shuffle partition count. A single bucket avoids the shuffle on write
    and suits tables that are only read with full scans.

    Keys need not be unique but must not be null. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        by_month: str | None = None,
        merge_after: int = 8,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._by_month = by_month
        self._merge_after = merge_after
        self._buckets = buckets
        self._log = CommitLog(spark, f"{path}/commits")

    def last_commit(self, up_to: int | None = None) -> Commit | None:
        """Return the latest commit, optionally at or before version `up_to`."""
        return self._log.last(up_to)

    def has_version(self, version: int) -> bool:
        """Return whether the table is at `version` or later."""
        commit = self.last_commit()
        return commit is not None and commit.version >= version

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of version `up_to`. A new table is empty."""
        return self.read_versioned(up_to).drop("_version")

    def read_versioned(self, up_to: int | None = None) -> DataFrame:
        """Read a snapshot like `read`, including the `_version` that wrote each row."""
        commit = self.last_commit(up_to)
        return self._visible(self._unhidden(commit.layers if commit else []))

    def read_near(self, lookup_df: DataFrame, up_to: int | None = None) -> DataFrame:
        """Read the partitions that the rows of `lookup_df` map to, pruning all others."""
        commit = self.last_commit(up_to)
        if commit is None:
            return self._visible(self._scan([])).drop("_version")
        # Safe to collect: at most one row per bucket or calendar month.
        partition_rows = (
            lookup_df.select(self._partition(commit.buckets)).distinct().collect()
        )
        df = self._unhidden(commit.layers, {part_id for (part_id,) in partition_rows})
        return self._visible(df).drop("_version")

    def read_keys(self, lookup_df: DataFrame, up_to: int | None = None) -> DataFrame:
        """Read the rows whose keys appear in `lookup_df`."""
        keys = lookup_df.select(*self.keys).distinct()
        return lookup(self.read_near(lookup_df, up_to), keys, self.keys, "left_semi")

    def written_in(self, version: int) -> DataFrame:
        """Read the rows written by `version`, scanning only their layer for a good size estimate."""
        commit = self.last_commit(version)
        df = self._visible(self._scan(commit.layers[-1:] if commit else []))
        return df.filter(F.col("_version") == version).drop("_version")

    def replace(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
        note: Mapping | None = None,
    ) -> int:
        """Upsert `df`, replacing all existing rows with matching keys.

        Args:
            df: Rows to upsert.
            cleared: Additional keys whose existing rows are deleted even if absent from `df`.
            version: Version to commit; defaults to the next one. The write is skipped if the table
                has already reached it, which makes replaying a micro-batch idempotent.
            note: JSON-serialisable metadata to store with the commit.

        Returns:
            The commit version.
        """
        return self._commit(df, cleared, version, note, replaces=True)

    def append(self, df: DataFrame, version: int | None = None) -> int:
        """Append `df`, keeping all existing rows. `version` works as in `replace`."""
        return self._commit(df, None, version, None, replaces=False)

    def unused_folders(self) -> list[str]:
        """List data directories not in the current version, for a retention job to remove."""
        commit = self.last_commit()
        all_folders = SmallFileStore(self.spark, f"{self.path}/data").names("*")
        referenced = {layer.folder for layer in commit.layers} if commit else set()
        return [
            self._folder_path(folder)
            for folder in sorted(set(all_folders) - referenced)
        ]

    def _commit(
        self,
        df: DataFrame,
        cleared: DataFrame | None,
        version: int | None,
        note: Mapping | None,
        replaces: bool,
    ) -> int:
        buckets = self._buckets or get_shuffle_partitions(df)
        previous = self.last_commit() or Commit(-1, buckets, [], {})
        version = previous.version + 1 if version is None else version
        if version <= previous.version:
            return version

        replaces_rows = replaces and bool(previous.layers)
        changes = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if replaces_rows and cleared is not None:
            tombstones = cleared.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        metadata_cols = {
            "_version": F.lit(version).cast("long"),
            "_replaces": F.lit(replaces_rows),
        }
        layer = self._write(
            changes.withColumns(metadata_cols), previous.buckets, replaces_rows
        )
        layers = self._merge_recent([*previous.layers, layer], previous.buckets)
        commit = Commit(
            version, previous.buckets, layers, {**previous.note, **(note or {})}
        )
        self._log.publish(commit, previous)
        return version

    def _merge_recent(self, layers: list[Layer], buckets: int) -> list[Layer]:
        """Run size-tiered compaction if at least `merge_after` recent layers qualify.

        Compaction starts at the oldest layer that is no larger than all newer layers combined.
        """
        for start in range(len(layers) - self._merge_after + 1):
            older_layers, to_compact = layers[:start], layers[start:]
            if to_compact[0].size <= sum(layer.size for layer in to_compact[1:]):
                replaces_rows = bool(older_layers) and any(
                    layer.replaces for layer in to_compact
                )
                df = self._unhidden(to_compact).filter(
                    F.isnull("_removed") | F.lit(replaces_rows)
                )
                return [*older_layers, self._write(df, buckets, replaces_rows)]
        return layers

    def _partition(self, buckets: int) -> Column:
        if self._by_month:
            return month_index(self._by_month)
        bucket_cols = [
            F.col(name).cast(self.schema[name].dataType) for name in self._bucket_by
        ]
        return F.pmod(F.xxhash64(*bucket_cols), buckets)

    def _write(self, df: DataFrame, buckets: int, replaces: bool) -> Layer:
        folder = uuid.uuid4().hex
        partitioned_df = df.withColumn("_part", self._partition(buckets))
        if self._by_month or buckets > 1:
            partitioned_df = partitioned_df.hint("rebalance", "_part")
        partitioned_df.write.partitionBy("_part").parquet(self._folder_path(folder))
        layer_files = SmallFileStore(self.spark, self._folder_path(folder))
        partitions = [
            int(name.removeprefix("_part=")) for name in layer_files.names("_part=*")
        ]
        return Layer(folder, partitions, layer_files.size(), replaces)

    def _unhidden(
        self, layers: list[Layer], part_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Return the rows and tombstones not superseded by a later version within `layers`."""
        upsert_layers = [layer for layer in layers if layer.replaces]
        if not upsert_layers:
            return self._scan(layers, part_ids)
        all_parts = {part_id for layer in layers for part_id in layer.partitions}
        merge_parts = scan_parts = (
            all_parts if part_ids is None else all_parts & set(part_ids)
        )
        if self._by_month in self.keys:
            # Rows are only superseded within their month, so months without upserts skip the join.
            merge_parts = scan_parts & {
                part_id for layer in upsert_layers for part_id in layer.partitions
            }
        upserts_by_key = (
            self._scan(upsert_layers, merge_parts)
            .filter("_replaces")
            .groupBy(*self.keys)
        )
        latest_versions = upserts_by_key.agg(F.max("_version").alias("_newest"))
        joined_df = lookup(self._scan(layers, merge_parts), latest_versions, self.keys)
        current_df = joined_df.filter(
            F.isnull("_newest") | (F.col("_version") >= F.col("_newest"))
        )
        return current_df.drop("_newest").unionByName(
            self._scan(layers, scan_parts - merge_parts)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(F.isnull("_removed")).select(*self.schema.names, "_version")

    def _scan(
        self, layers: list[Layer], part_ids: Collection[int] | None = None
    ) -> DataFrame:
        file_schema = StructType([*self.schema, *_METADATA_SCHEMA])
        paths = [
            f"{self._folder_path(layer.folder)}/_part={part_id}"
            for layer in layers
            for part_id in layer.partitions
            if part_ids is None or part_id in part_ids
        ]
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in file_schema
            ]
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(file_schema).parquet(*paths)

    def _folder_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"
