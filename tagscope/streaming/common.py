"""Shared pieces of the streaming jobs: file sources and replay-safe batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.report import replace_by_key
from ..sources.storage import is_complete, is_folder, snapshot_versions


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing anywhere under ``folder`` (file names matching ``pattern``) as a stream.

    A table stored as a folder named ``pattern`` gives all of its part files.
    """
    if "*" not in pattern and is_folder(spark, f"{folder}/{pattern}"):
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def version_for_batch(batch_id: int) -> int:
    return batch_id + 1


def previous_snapshot(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Latest complete version written by an earlier batch than ``batch_id``."""
    older = [v for v in snapshot_versions(spark, table) if v < version_for_batch(batch_id)]
    return spark.read.parquet(f"{table}/v={older[-1]:08d}") if older else None


def write_batch_snapshot(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the version of ``table`` that belongs to ``batch_id``; a replay rewrites it."""
    df.write.mode("overwrite").parquet(f"{table}/v={version_for_batch(batch_id):08d}")


def upsert_batch(spark: SparkSession, table: str, updates: DataFrame, keys: list[str], batch_id: int) -> None:
    """New version for ``batch_id``: the previous batch's version upserted with ``updates``."""
    base = previous_snapshot(spark, table, batch_id)
    merged = updates if base is None else replace_by_key(base, updates, keys)
    write_batch_snapshot(merged, table, batch_id)


def read_latest_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    versions = snapshot_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table}/v={versions[-1]:08d}")


def appended_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch folders under ``folder`` (written with overwrite per batch id)."""
    if not is_complete(spark, folder) and not snapshot_versions(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/v={v:08d}" for v in snapshot_versions(spark, folder)])
