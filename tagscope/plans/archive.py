"""Lasting archives: distinct posts by day, and every version of the report's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.times import post_time
from ..operators.report import latest_per_key
from ..sources import dumps as D
from ..sources import scores as S
from ..sources.storage import list_children, staged, write_partitions
from ..sources.tables import scan_lines
from .context import Tables
from .serving import KEYS, ingest_new_dumps

_SAME = [f.name for f in schemas.POST_FIELDS.fields if f.name != "favorites"]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row for each post with its UTC ``day``; lines are copies if all fields but the likes are equal.

    Works on single lines and on its own results, so archives are merged by it too. The copy
    of the first file and line gives its place; likes only grow, so the most count.
    """
    if "n_copies" not in posts.columns:
        posts = posts.withColumn("n_copies", F.lit(1).cast("long"))
    post = F.sha2(F.to_json(F.struct(*_SAME), {"ignoreNullFields": "false"}), 256)
    first = F.min_by(F.struct(*_SAME), F.struct("dump_file", "line_no"))
    found = posts.groupBy(post.alias("post")).agg(
        F.min(F.struct("dump_file", "line_no")).alias("place"), F.sum("n_copies").alias("n_copies"),
        F.max("favorites").alias("favorites"), first.alias("fields"))
    return found.select(F.to_date(post_time("fields.timestamp")).alias("day"), "place.*", "n_copies", "favorites", "fields.*")


def add_to_archive(spark: SparkSession, post_lines: DataFrame, folder: str) -> DataFrame:
    """Add the dump files that the archive in ``folder`` doesn't have yet, and return all its posts.

    Each batch of new files keeps its distinct posts by day; ``read_archive`` merges the
    batches. Files that were added before are skipped, and a stopped batch is finished by the next run.
    """
    ingest_new_dumps(spark, post_lines, folder)
    schema = D.parsed_lines(post_lines).schema
    for batch in sorted(x for x in list_children(spark, f"{folder}/manifest") if x.startswith("batch=")):
        staged(spark, f"{folder}/days/{batch}", lambda: distinct_posts(D.parsed_posts(
            spark.read.schema(schema).parquet(f"{folder}/lines/{batch}"))), ["day"])
    return read_archive(spark, folder)


def read_archive(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The archived posts, of one ``day`` (read alone) or of all."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.POST_FIELDS.fields)
    stored = spark.read.schema(f"dump_file string, line_no long, n_copies long, {fields}, day date").parquet(f"{folder}/days")
    if day is not None:
        stored = stored.where(F.col("day") == F.lit(day).cast("date"))
    return distinct_posts(stored).select("day", "dump_file", "line_no", "n_copies", *schemas.POST_FIELDS.fieldNames())


def archive_from_files(spark: SparkSession, dumps: str | list[str], folder: str) -> DataFrame:
    """``add_to_archive`` for a folder of raw text dumps."""
    return add_to_archive(spark, scan_lines(spark, dumps), folder)


def post_archive(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts of all dump files by day; the archive lasts in one folder for each data folder."""
    t = Tables(spark, root)
    return add_to_archive(spark, t.post_lines, t.state("post_archive"))


def score_versions(rows: DataFrame) -> DataFrame:
    """Versions of each (hashtag, location): runs of scoring that gave equal results are one version.

    ``rows`` are imported scores. Of several in one run, that of the last file and line counts.
    """
    results = latest_per_key(rows, [*KEYS, "run_id"], ["score_file", "line_no"])
    by_run = Window.partitionBy(*KEYS).orderBy("run_id")
    values = F.struct("sentiment_label", "sentiment_score", "obscenity_overall", "obscenity_pure",
                      F.array_sort(F.map_entries("emotion")).alias("emotion"))
    starts = results.withColumn("values", values).withColumn("before", F.lag("values").over(by_run))
    starts = starts.withColumn("starts", F.lag("run_id").over(by_run).isNull() | ~F.col("values").eqNullSafe(F.col("before")))
    runs = starts.withColumn("version", F.count_if("starts").over(by_run))
    first = F.min_by(F.struct("sentiment_label", "sentiment_score", "obscenity_overall", "obscenity_pure", "emotion"), "run_id")
    versions = runs.groupBy(*KEYS, "version").agg(F.min("run_id").alias("from_run"), F.max("run_id").alias("last_run"), first.alias("first"))
    in_order = Window.partitionBy(*KEYS).orderBy("from_run")
    return versions.select(*KEYS, "from_run", "last_run", F.lead("from_run").over(in_order).isNull().alias("is_current"), "first.*",
                           (F.col("first.sentiment_score") - F.lag("first.sentiment_score").over(in_order)).alias("score_change"))


def add_score_runs(spark: SparkSession, score_lines: DataFrame, folder: str) -> DataFrame:
    """Add scorer output to the history in ``folder`` and return all versions.

    A run is given with all of its lines and replaces what was stored for it, so runs may come
    late or again. ``folder/rejects`` keeps the lines that aren't scores, by run.
    """
    write_partitions(S.rejected_score_lines(score_lines), f"{folder}/rejects", ["run_id"])
    rows = S.import_score_lines(score_lines)
    write_partitions(rows, f"{folder}/runs", ["run_id"])
    return score_versions(spark.read.schema(rows.schema).parquet(f"{folder}/runs"))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each group's scores; the history lasts in one folder for each data folder."""
    t = Tables(spark, root)
    return add_score_runs(spark, t.score_lines, t.state("report_history"))
