"""Queries over scorer output and the serving table, and the dump ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import posts as P
from ..operators.report import (latest_per_key, read_latest, replace_by_key, sanitize_keys,
                                serving_text, serving_text_from_scores, upsert_snapshot)
from ..schemas import SERVING_COLUMNS
from ..sources import dumps as D
from ..sources import scores as S
from ..sources.storage import is_complete, list_children, staged, write_snapshot, write_stage
from . import core, pipelines
from .context import Tables

SCORE_ORDER = ["run_id", "score_file", "line_no"]
KEYS = ["hashtag", "location"]


def _score_lines_by_fit(t: Tables, out: str) -> DataFrame:
    """All score lines, parsed in one pass and stored by whether they fit: scores in one part, rejects in the other."""
    parsed = S.parse_score_lines(t.score_lines)
    if not is_complete(t.spark, f"{out}/lines"):
        write_stage(parsed, f"{out}/lines", ["fits"])
    return t.spark.read.schema(parsed.schema).parquet(f"{out}/lines")


def import_score_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed score rows of the scorer lines, with rejected lines written aside."""
    t = Tables(spark, root)
    out = t.folder("import_score_lines", ["score_lines"])
    return S.parsed_scores(_score_lines_by_fit(t, out))


def sanitize_report_text(spark: SparkSession, root: str) -> DataFrame:
    """Imported score keys stripped the way the serving table stores them."""
    t = Tables(spark, root)
    rows = sanitize_keys(S.import_score_lines(t.score_lines))
    return rows.select("score_file", "line_no", "raw_hashtag", "raw_location", "hashtag", "location")


def upsert_report(spark: SparkSession, root: str) -> DataFrame:
    """Current score per (hashtag, location): newest run, then last file and line."""
    t = Tables(spark, root)
    rows = S.import_score_lines(t.score_lines)
    cur = latest_per_key(rows, KEYS, SCORE_ORDER)
    return cur.select("hashtag", "location", "run_id", "sentiment_label", "sentiment_score",
                      "obscenity_overall", "obscenity_pure", "emotion")


def publish_serving_report(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the newest imported scores into the serving table as a new snapshot."""
    t = Tables(spark, root)
    out = t.folder("publish_serving_report", ["score_lines", "report_current"])
    scores = S.parsed_scores(_score_lines_by_fit(t, out))
    updates = latest_per_key(sanitize_keys(scores).drop("raw_hashtag", "raw_location"),
                             KEYS, SCORE_ORDER)
    new_rows = serving_text_from_scores(updates)
    table = f"{out}/serving_report"
    if not is_complete(spark, f"{out}/published"):
        merged = replace_by_key(t.report_current.select(*SERVING_COLUMNS), new_rows, KEYS)
        write_snapshot(merged, table)
        spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(f"{out}/published")
    return read_latest(spark, table)


def serving_report_text(spark: SparkSession, root: str) -> DataFrame:
    """The scored report in the serving table's six text columns."""
    return serving_text(core.regional_report(spark, root))


def export_score_records(spark: SparkSession, root: str) -> DataFrame:
    """Append one JSON line per scored group to the score folder."""
    t = Tables(spark, root)
    report = core.regional_report(spark, root)
    line = F.to_json(F.struct(
        F.col("hashtag"), F.col("location"),
        F.struct(F.col("sentiment.label").alias("label"), F.col("sentiment.score").alias("score")).alias("sentiment"),
        F.struct(F.col("obscenity_overall").alias("overall"), F.col("obscenity_pure").alias("pure")).alias("obscenity"),
        F.col("emotion")))
    records = report.select("hashtag", "location", line.alias("line"))
    records.select("line").write.mode("append").text(t.state("scores"))
    return records


def stale_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows whose sanitized key is no longer a (top tag, location) group."""
    t = Tables(spark, root)
    groups = core.document_stage(t).select(
        F.regexp_replace("hashtag", r"[^A-Za-z0-9 .]", "").alias("hashtag"),
        F.regexp_replace("location", r"[^A-Za-z0-9 .]", "").alias("location")).distinct()
    return t.report_current.join(groups, KEYS, "left_anti").select(*SERVING_COLUMNS)


def ingest_post_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts from the dump lines; rejects written to their own table."""
    t = Tables(spark, root)
    out = t.folder("ingest_post_dumps", ["post_lines"])
    parsed = D.parsed_lines(t.post_lines)
    if not is_complete(spark, f"{out}/lines"):
        write_stage(parsed, f"{out}/lines", ["status"])
    return D.parsed_posts(spark.read.schema(parsed.schema).parquet(f"{out}/lines"))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank dump lines that are not valid posts, with the reason."""
    return D.rejected_lines(Tables(spark, root).post_lines)


def dump_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per dump file: lines, blanks, valid, rejected and already-seen lines."""
    return D.dump_line_audit(Tables(spark, root).post_lines)


def late_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid dump lines posted over an hour before their file's hour."""
    return D.late_dump_lines(Tables(spark, root).post_lines)


def refresh_report_with_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Ingest newly landed dump files, then rebuild the scored report over all posts.

    Files are ingested once: a manifest of ingested file names is kept, and a
    rerun only ingests files missing from it. Ingested posts have no post_id and
    order after the typed posts, by file and line, inside documents.
    """
    t = Tables(spark, root)
    ingested = ingest_new_dumps(spark, t.post_lines, t.state("dumps"))
    base = t.folder("refresh_report_with_dumps", core.SCORED, k=core.TOP_K,
                    dumps=sorted(list_children(spark, f"{t.state('dumps')}/manifest")))
    corpus = (t.posts.select("*", F.lit(0).alias("src"), F.lit(None).cast("string").alias("dump_file"),
                             F.lit(None).cast("long").alias("line_no"))
              .unionByName(ingested.select(F.lit(None).cast("long").alias("post_id"), "*", F.lit(1).alias("src"))
                           .select("post_id", *[c for c in t.posts.columns if c != "post_id"], "src", "dump_file", "line_no")))
    top, selected = pipelines.trending_corpus(spark, corpus, t.blocked_tags, f"{base}/corpus", core.TOP_K)
    pipelines.regional_documents(spark, top, selected, t.state_codes, f"{base}/corpus",
                                 order=("src", "post_id", "dump_file", "line_no", "message"))
    rows = pipelines.score_report(pipelines.top_tag_mentions(selected, top, t.state_codes), t.lexicon)
    return pipelines.publish_report(spark, rows, f"{base}/run", t.state("report"))


def ingest_new_dumps(spark: SparkSession, post_lines: DataFrame, folder: str) -> DataFrame:
    """Ingest the dump files not ingested before and return all ingested posts.

    A batch first writes which new files it covers, then their lines, by status, and at
    last the manifest. Files in a manifest are skipped on later runs; a batch stopped
    before is finished for the files that it had listed, and files landed since get the next.
    """
    parsed = D.parsed_lines(post_lines)
    done: list[str] = []
    while True:
        name = f"batch={len(done) + 1:06d}"
        if not is_complete(spark, f"{folder}/manifest/{name}"):
            fresh = post_lines
            if done:
                seen = spark.read.parquet(*[f"{folder}/manifest/{b}" for b in done])
                fresh = post_lines.join(seen, post_lines.dump_file.eqNullSafe(seen.dump_file), "left_anti")
            if fresh.isEmpty():
                break
            files = staged(spark, f"{folder}/files/{name}", lambda: fresh.select("dump_file").distinct())
            lines = post_lines.join(files, post_lines.dump_file.eqNullSafe(files.dump_file), "left_semi")
            write_stage(D.parsed_lines(lines), f"{folder}/lines/{name}", ["status"])
            write_stage(files, f"{folder}/manifest/{name}")
        done.append(name)
    if not done:
        return D.parsed_posts(parsed)
    return D.parsed_posts(spark.read.schema(parsed.schema).option("basePath", f"{folder}/lines")
                          .parquet(*[f"{folder}/lines/{b}" for b in done]))
