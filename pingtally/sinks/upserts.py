"""A table with one row per key, for streams that update a small fraction of keys per trigger."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from pingtally.operators.documents import get_earliest_rows
from pingtally.sinks.files import Folder
from pingtally.sinks.tables import SnapshotTable
from pingtally.sources.schemas import extend_schema

_COMPLETE, _NOTES = "_COMPLETE", "_NOTES"


class UpsertTable(SnapshotTable):
    """A merge-on-read table: a base snapshot plus change batches that override its rows by key.

    An upsert writes only the changed rows. Changes are compacted into a new snapshot every
    ``compact_every`` batches, which bounds the number of batches a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        compact_every: int = 24,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int, **metadata) -> None:
        """Upsert ``df`` by key. Batch IDs must increase, though the last batch may be retried."""
        changes_dir = self._changes()
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.parquet(changes_dir.join(f"batch={batch_id}"))
        changes_dir.write_text(f"batch={batch_id}/{_NOTES}", json.dumps(metadata))
        changes_dir.touch(f"batch={batch_id}/{_COMPLETE}")
        if len(_list_committed_batches(changes_dir)) >= self.compact_every:
            self.replace(self.read(), **metadata)

    def notes(self) -> dict:
        """Return the metadata of the last committed upsert."""
        if batch_paths := _list_committed_batches(self._changes()):
            latest_path = max(
                batch_paths, key=lambda path: int(path.rpartition("=")[2])
            )
            return json.loads(Folder(self.spark, latest_path).read_text(_NOTES))
        return self.versions.notes()

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering to the keys in ``keys_df`` before merging."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys_df is None else df.join(keys_df, self.key, "left_semi")

        snapshot_df = filter_by_keys(super().read())
        changes_dir = self._changes()
        if not (batch_paths := _list_committed_batches(changes_dir)):
            return snapshot_df
        reader = self.spark.read.schema(extend_schema(self.schema, batch=LongType()))
        changes_df = filter_by_keys(
            reader.option("basePath", changes_dir.path).parquet(*batch_paths)
        )
        latest_df = get_earliest_rows(changes_df, [self.key], -F.col("batch")).drop(
            "batch"
        )
        return latest_df.unionByName(snapshot_df.join(latest_df, self.key, "left_anti"))

    def _changes(self) -> Folder:
        return Folder(self.spark, f"{self.versions.current()}/_changes")


def _list_committed_batches(changes_dir: Folder) -> list[str]:
    """Return the paths of the fully written change batches."""
    return [
        changes_dir.join(name.partition("/")[0])
        for name in changes_dir.find(f"batch=*/{_COMPLETE}")
    ]
