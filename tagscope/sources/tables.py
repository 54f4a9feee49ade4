"""Reading the input tables and raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import materialize
from ..functions.sets import broadcast_if_small

# Declared schemas of the named input tables; reads never infer a schema.
TABLE_SCHEMAS = {
    "posts": schemas.POSTS,
    "post_lines": schemas.POST_LINES,
    "score_lines": schemas.SCORE_LINES,
    "blocked_tags": schemas.BLOCKLIST,
    "state_codes": schemas.STATES,
    "lexicon": schemas.LEXICON,
    "report_current": schemas.SERVING,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of every file under ``paths`` as (dump_file, line_no, line), numbered from 1 in each file.

    Repeated lines and the same line in two files are all kept, so several paths behave as
    UNION ALL. Folders are read with all that lies under them.
    """
    if isinstance(paths, str):
        paths = [paths]
    lines = (spark.read.option("recursiveFileLookup", "true").text(paths)
             .select(F.col("_metadata.file_path").alias("dump_file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    return number_lines(materialize(lines))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of files that several tasks have read: ``dump_file, start`` (of the split)``, at, line``.

    ``at`` rises by one from line to line of a split. Only the number of lines in each split
    is added up over a file, so no file passes through a single task.
    """
    splits = lines.groupBy("dump_file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("dump_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("dump_file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return (lines.join(broadcast_if_small(shifts), ["dump_file", "start"])
            .select("dump_file", (F.col("at") + F.col("shift")).alias("line_no"), "line"))
