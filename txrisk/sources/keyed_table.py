"""A Parquet table updated by numbered upsert batches, for jobs that must be safe to restart."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number, xxhash64

from txrisk.sources.storage import join_path, is_complete, list_names, materialise

_FOLDER_NAME = re.compile(r"(\d{12})-(full|changes)")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as one folder per batch.

    A batch contains complete rows, not increments, and writes only to its own folder, so retries are idempotent
    and readers ignore incomplete batches. Most batches store only their changes. A full snapshot is written every
    ``full_every`` batches, which bounds the read cost and makes older folders safe to delete. Rows that don't
    satisfy the SQL predicate ``live`` are treated as deleted.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    live: str = "true"
    full_every: int = 16

    def _folders(self, before: int | None) -> list[str]:
        """Return the folders of the latest snapshot and subsequent change batches, newest first."""
        folders = []
        for name in reversed(list_names(self.spark, self.location)):
            match = _FOLDER_NAME.fullmatch(name)
            folder = join_path(self.location, name)
            if (
                match
                and (before is None or int(match[1]) < before)
                and is_complete(self.spark, folder)
            ):
                folders.append(folder)
                if match[2] == "full":
                    break
        return folders

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._folders(None))

    def next_batch_no(self) -> int:
        """Return the latest committed batch number plus one, or 0 if there are no batches."""
        folders = self._folders(None)
        return (
            int(_FOLDER_NAME.fullmatch(folders[0].rpartition("/")[2])[1]) + 1
            if folders
            else 0
        )

    def read(self, before: int | None = None, keys_first: bool = False) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        Use ``keys_first`` when reading all columns. It first materialises the keys of the replaced rows in the
        scratch folder. When changes are mostly inserts, there are few enough keys to avoid shuffling the snapshot.
        """
        folders = self._folders(before)
        if not folders:
            raise FileNotFoundError(f"Nothing has been stored at {self.location}")
        snapshot_df = self.spark.read.parquet(folders.pop())
        if not folders:
            return snapshot_df
        changes_df = self.spark.read.schema(
            snapshot_df.withColumn("_batch_no", lit(0)).schema
        ).parquet(*folders)
        if len(folders) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_batch_no"))
            changes_df = changes_df.withColumn(
                "_age", row_number().over(dedup_window)
            ).filter("_age = 1")
        return self._merged(
            snapshot_df, changes_df.select(*snapshot_df.columns), keys_first
        )

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        prior_batch_count = len(self._folders(batch_no))
        if 0 < prior_batch_count < self.full_every:
            batch_type = "changes"
            output_df = df.withColumn("_batch_no", lit(batch_no))
        elif prior_batch_count:
            batch_type = "full"
            output_df = self._merged(self.read(batch_no), materialise(df))
        else:
            batch_type = "full"
            output_df = df.filter(self.live)
        writer = output_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(join_path(self.location, f"{batch_no:012}-{batch_type}"))

    def _merged(
        self, snapshot_df: DataFrame, changes_df: DataFrame, keys_first: bool = False
    ) -> DataFrame:
        replaced_df = (
            self._replaced_keys(snapshot_df, changes_df) if keys_first else changes_df
        )
        join_condition = [
            snapshot_df[key].eqNullSafe(replaced_df[key]) for key in self.keys
        ]
        return snapshot_df.join(replaced_df, join_condition, "left_anti").unionByName(
            changes_df.filter(self.live)
        )

    def _replaced_keys(
        self, snapshot_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Return the changed keys that also exist in the snapshot.

        Only hashes of the snapshot's keys are shuffled. A hash collision adds an extra changed key, which is harmless.
        """
        key_hash = xxhash64(*self.keys).alias("_digest")
        matched_df = snapshot_df.select(key_hash).join(
            changes_df.select(key_hash, *self.keys), "_digest"
        )
        return materialise(matched_df.select(*self.keys).distinct())
