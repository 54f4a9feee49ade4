"""The staged end-to-end jobs.

1. trending corpus: count tags of kept posts, keep the top k with ties, and select
   the kept posts carrying a top tag. Both tables are written.
2. regional documents: one document of messages per (top tag, location), stored in parts.
3. regional report: score each group with the lexicon and upsert the scores into
   the report keyed by (hashtag, location).

Every stage is written to a folder under the shared checkpoint root and read back
by the next one; a restarted job reuses finished stages, so a stop after any stage
costs only the unfinished work. Writes replace half-written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.documents import document_parts, mentions
from ..operators.geo import resolve_location
from ..operators.posts import count_tags, kept_posts, select_posts, top_tags, with_tags
from ..operators.report import upsert_snapshot
from ..operators.scoring import score_groups
from ..sources.dumps import ingest_post_dumps
from ..sources.lookups import load_blocklist, load_states
from ..sources.storage import staged
from ..sources.tables import scan_lines

REPORT_KEYS = ["hashtag", "location"]


def trending_corpus(spark: SparkSession, posts: DataFrame, blocked: DataFrame, out_dir: str,
                    k: int = 40) -> tuple[DataFrame, DataFrame]:
    """Write and return (top tags, selected posts).

    The count pass reads only the tag column and writes the counts per tag; the top
    tags are cut from that small table. The selection pass reads whole posts and
    matches them against the written top-tag table, so the posts are scanned twice
    but never shuffled.
    """
    counts = staged(spark, f"{out_dir}/tag_counts", lambda: count_tags(kept_posts(posts, blocked)))
    top = staged(spark, f"{out_dir}/top_tags", lambda: top_tags(counts, k))
    selected = staged(spark, f"{out_dir}/selected_posts",
                      lambda: select_posts(kept_posts(posts, blocked), top).select(*posts.columns))
    return top, selected


def top_tag_mentions(selected: DataFrame, top: DataFrame, states: DataFrame,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Mentions of top tags in selected posts, with location and one-line message."""
    located = resolve_location(with_tags(selected), states)
    return mentions(located, top, extra)


def regional_documents(spark: SparkSession, top: DataFrame, selected: DataFrame, states: DataFrame,
                       out_dir: str, order: tuple[str, ...] = ("post_id", "message")) -> DataFrame:
    """Write and return the documents of each (top tag, location), in parts."""
    extra = tuple(c for c in order if c not in ("post_id", "message"))
    return staged(spark, f"{out_dir}/documents",
                  lambda: document_parts(top_tag_mentions(selected, top, states, extra), order))


def document_messages(documents: DataFrame) -> DataFrame:
    """The messages of stored documents or parts of them, one row each, for scoring."""
    parts = F.split(F.col("document"), "\n")
    return documents.select(*REPORT_KEYS, F.explode(F.slice(parts, 1, F.size(parts) - 1)).alias("message"))


def score_report(groups: DataFrame, lexicon: DataFrame, text: str = "message") -> DataFrame:
    """Scored report rows, one per (hashtag, location) of ``groups``."""
    return score_groups(groups, REPORT_KEYS, text, lexicon)


def publish_report(spark: SparkSession, rows: DataFrame, run_dir: str, report_table: str) -> DataFrame:
    """Save this run's rows, upsert them into the report, and return them.

    The rows are written once per run folder. Upserting them again leaves the report
    unchanged, and brings them back if another run has replaced them since.
    """
    saved = staged(spark, f"{run_dir}/report_rows", lambda: rows)
    upsert_snapshot(spark, report_table, saved, REPORT_KEYS)
    return saved


def report_from_files(spark: SparkSession, dumps: str | list[str], blocklist: str, states: str, lexicon: DataFrame,
                      out_dir: str, report_table: str, k: int = 40) -> DataFrame:
    """The whole chain from raw files: dump folders, a blocklist and a state list in CSV.

    ``out_dir`` holds this run's stages, so a new set of dumps takes a new one;
    ``report_table`` is the lasting report. Returns this run's scored rows.
    """
    posts = staged(spark, f"{out_dir}/posts", lambda: ingest_post_dumps(scan_lines(spark, dumps)).withColumn(
        "post_id", F.lit(None).cast("long")))
    places = load_states(spark, states)
    top, selected = trending_corpus(spark, posts, load_blocklist(spark, blocklist), out_dir, k)
    regional_documents(spark, top, selected, places, out_dir, order=("dump_file", "message"))
    return publish_report(spark, score_report(top_tag_mentions(selected, top, places), lexicon), out_dir, report_table)
