"""Parquet tables that are bucketed by key and support upserts.

Every key hashes to one of ``NUM_HASH_SLOTS`` slots. Each version has a power-of-two bucket count
based on its size, and a slot's low-order bits give its bucket ID. The same list of slots can
therefore prune files in every version, and a snapshot can be joined as a bucketed table.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import storage
from starsift.plans.joins import materialize_if_large
from starsift.plans.sizing import estimated_bytes, fits_broadcast, task_count
from starsift.plans.top import top_n_per_group
from starsift.sources.files import SUCCESS_MARKER_OPTIONS
from starsift.sources.versioned import VersionStore

NUM_HASH_SLOTS = 2**16

# Minimum bucket size. The bucket count is also capped at the partition count of a large shuffle.
PART_BYTES = 32 * 1024 * 1024

# Minimum ratio of total batch size to snapshot size at which compaction is worthwhile.
_COMPACTION_THRESHOLD = 0.1


def latest_per_key(rows: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Return the single row with the highest ``sequence`` for each key; nulls rank lowest."""
    return top_n_per_group(rows, keys, [F.desc(sequence)], 1).drop("place")


def hash_slot(*keys: str) -> Column:
    """Compute a key's ``slot`` with the hash that Spark uses for partitioning and bucketing."""
    return F.pmod(F.hash(*keys), F.lit(NUM_HASH_SLOTS)).alias("slot")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata in the catalog. Dropping an external table keeps its files.
    """
    table_name = f"starsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class _BucketedVersionStore(VersionStore):
    """A version store with one key-sorted file per bucket. ``_SUCCESS`` holds the bucket count."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self._keys = keys

    def parts(self, version: int) -> int:
        marker = storage.join(self._folder(version), "_SUCCESS")
        return int(storage.read_text(self._spark, marker) or 1)

    def read_slots(self, versions: Sequence[int], slots: Collection[int]) -> DataFrame:
        """Read ``versions``, pruned to the buckets that contain any of ``slots``."""
        versions_by_bucket_count = defaultdict(list)
        scans = []
        for version in versions:
            versions_by_bucket_count[self.parts(version)].append(version)
        for num_buckets, version_group in versions_by_bucket_count.items():
            bucket_ids = ",".join(
                sorted({f"{slot % num_buckets:05d}" for slot in slots})
            )
            # Spark suffixes each bucket's file name with the bucket ID.
            file_glob = f"*_{{{bucket_ids}}}.c*" if num_buckets > 1 else None
            scans.append(self.read(version_group, pathGlobFilter=file_glob))
        return reduce(DataFrame.unionByName, scans)

    def read_bucketed(self, version: int) -> DataFrame:
        """Read a version as a bucketed table so that joins on its key avoid shuffling it."""
        schema_ddl = self.read([version]).schema.toDDL()
        keys = ", ".join(self._keys)
        with _temporary_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({keys}) "
                f"INTO {self.parts(version)} BUCKETS LOCATION :folder",
                {"folder": storage.qualify_path(self._spark, self._folder(version))},
            )
            return self._spark.table(table_name)

    def _save(self, rows: DataFrame, folder: str) -> None:
        max_buckets = min(
            estimated_bytes(rows) // PART_BYTES, task_count(self._spark), NUM_HASH_SLOTS
        )
        if max_buckets < 2:
            super()._save(rows, folder)
            return
        num_buckets = 2 ** (max_buckets.bit_length() - 1)
        writer = rows.repartition(num_buckets, *self._keys).write.bucketBy(
            num_buckets, *self._keys
        )
        writer = writer.sortBy(*self._keys).options(
            **dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
        )
        with _temporary_table_name(rows.sparkSession) as table_name:
            location = storage.qualify_path(self._spark, folder)
            writer.saveAsTable(table_name, "parquet", "overwrite", path=location)
        temp_marker = storage.join(folder, "_parts")
        storage.write_text(self._spark, temp_marker, str(num_buckets))
        storage.rename(self._spark, temp_marker, storage.join(folder, "_SUCCESS"))


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``sequence`` per non-null key.

    A merge writes only its own batch, so its cost scales with the batch rather than the table.
    Reads apply the batches to the latest full snapshot without shuffling it, and lookups scan only
    the buckets that can contain their keys. Every ``compact_every`` versions, the batches are
    compacted into a new snapshot if they have reached the size threshold.

    Conflicts are resolved by sequence, so late and replayed batches are safe. To delete a key,
    merge a tombstone row. It must be retained, or a late update would reinsert the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence: str,
        compact_every: int = 16,
    ):
        self._keys = list(keys)
        self._sequence = sequence
        self._compact_every = compact_every
        self._snapshots = _BucketedVersionStore(
            spark, storage.join(path, "snapshots"), keys
        )
        self._batches = _BucketedVersionStore(
            spark, storage.join(path, "batches"), keys
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if the table does not exist."""
        return max([-1, *self._snapshots.numbers(), *self._batches.numbers()])

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``, which must have unique keys."""
        self._snapshots.write(self.version() + 1 if version is None else version, rows)

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``. Pass ``version`` to retry a version another table did not commit."""
        version = self.version() + 1 if version is None else version
        if version == 0:
            self.replace(self._latest(rows), version)
            return
        self._batches.write(version, self._latest(rows))
        # An earlier attempt at this version may have left a snapshot that would hide the new batch.
        if version in self._snapshots.numbers() or self._is_cluttered(version):
            self._compact(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._overlay(*self._layers(version))

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, filtering before deduplicating or shuffling."""
        return self._pick(keys_df, self._keys, version).drop("slot")

    def lookup_slots(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the slots that ``keys_df`` hashes to, to recompute per-slot totals."""
        return self._pick(keys_df, ["slot"], None)

    def _pick(
        self, keys_df: DataFrame, join_keys: list[str], version: int | None
    ) -> DataFrame:
        base_versions, batch_versions = self._layers(version)
        layers = [
            (self._snapshots, base_versions),
            *([(self._batches, batch_versions)] if batch_versions else []),
        ]
        stored_schema = self._snapshots.read(base_versions).schema
        slot = hash_slot(*self._keys)
        typed_keys = keys_df.select(
            [F.col(key).cast(stored_schema[key].dataType) for key in self._keys]
        )
        keys_df = materialize_if_large(typed_keys.distinct()).select("*", slot)
        if any(store.parts(v) > 1 for store, versions in layers for v in versions):
            slots = [row.slot for row in keys_df.select("slot").distinct().collect()]
            scans = [store.read_slots(versions, slots) for store, versions in layers]
        else:
            scans = [store.read(versions) for store, versions in layers]
        rows = (
            reduce(DataFrame.unionByName, scans)
            .select("*", slot)
            .join(keys_df, join_keys, "semi")
        )
        return self._latest(rows) if batch_versions else rows

    def _is_cluttered(self, version: int) -> bool:
        if version % self._compact_every:
            return False
        base_versions, batch_versions = self._layers(version)
        batch_bytes = estimated_bytes(self._batches.read(batch_versions))
        return batch_bytes >= _COMPACTION_THRESHOLD * estimated_bytes(
            self._snapshots.read(base_versions)
        )

    def _compact(self, version: int) -> None:
        """Compact the batches into a new snapshot, keeping the previous one for active readers."""
        base_versions, batch_versions = self._layers(version - 1)
        self.replace(self._overlay(base_versions, [*batch_versions, version]), version)
        self._snapshots.discard_before(base_versions[0])
        self._batches.discard_before(base_versions[0] + 1)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, self._sequence)

    def _layers(self, version: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version (if any) and later batch versions, up to ``version``."""
        max_version = self.version() if version is None else version
        base_versions = [v for v in self._snapshots.numbers() if v <= max_version][-1:]
        return base_versions, [
            v for v in self._batches.numbers() if base_versions < [v] <= [max_version]
        ]

    def _overlay(
        self, base_versions: list[int], batch_versions: Sequence[int]
    ) -> DataFrame:
        snapshot = self._snapshots.read(base_versions)
        if not batch_versions:
            return snapshot
        updates = self._batches.read(batch_versions)
        updated_keys = materialize_if_large(updates.select(self._keys))
        if fits_broadcast(updated_keys):
            candidates = snapshot.join(
                F.broadcast(updated_keys), self._keys, "semi"
            ).unionByName(updates)
            unchanged = snapshot.join(F.broadcast(updated_keys), self._keys, "anti")
            return unchanged.unionByName(self._latest(candidates)).select(
                snapshot.columns
            )
        if self._snapshots.parts(*base_versions) == 1:
            return self._latest(snapshot.unionByName(updates))
        return self._overlay_by_part(*base_versions, updates)

    def _overlay_by_part(self, version: int, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` using a bucketed join, which avoids shuffling the snapshot."""
        snapshot = self._snapshots.read_bucketed(version)
        updates = self._latest(
            updates.repartition(self._snapshots.parts(version), *self._keys)
        )
        old_df, new_df = (
            df.select(*self._keys, F.struct(*snapshot.columns).alias(side))
            for df, side in ((snapshot, "old"), (updates, "new"))
        )
        # Wrap the sequence values in arrays so that null compares as the lowest value.
        old_sequence, new_sequence = (
            F.array(f"{side}.{self._sequence}") for side in ("old", "new")
        )
        keep_old = F.col("new").isNull() | (old_sequence > new_sequence)
        latest_row = F.when(keep_old, F.col("old")).otherwise(F.col("new")).alias("row")
        return (
            old_df.join(new_df, self._keys, "full").select(latest_row).select("row.*")
        )
