"""Ingesting raw JSON-lines post dumps into typed posts, with a rejects table.

A line is valid when it is exactly one JSON object whose known fields have the
post types: ``favorites`` an integer, ``hashTags`` an array of strings,
``possibly_sensitive`` a boolean and the other nine strings. Any field may be
null or missing, key order and white space do not matter, unknown keys are
ignored, and of a repeated key the last value counts. Blank lines are skipped; every other line is either a post or a reject
with reason ``not_json`` (not one complete JSON object) or ``bad_type``.

Parsing runs in the JVM through Spark's VARIANT functions: the line is wrapped
in brackets so that trailing text after the object makes it unparsable, and each
field's JSON type is checked with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import evaluate_once, materialize
from ..functions.times import hour_start, post_time

# JSON types each known field may hold (besides missing or null).
FIELD_TYPES = {
    "favorites": ("BIGINT",),
    "hashTags": ("ARRAY<STRING>", "ARRAY<VOID>"),
    "possibly_sensitive": ("BOOLEAN",),
}
STRING_TYPES = ("STRING",)

BLANK = r"^\s*$"


def _field_ok(v: Column, name: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
    allowed = FIELD_TYPES.get(name, STRING_TYPES) + ("VOID",)
    return kind.isNull() | kind.isin(*allowed)


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status`` (blank, valid, not_json, bad_type) and the parsed object ``__v``.

    Each line is parsed once; the field type checks and the typed fields then
    only read the parsed value.
    """
    # A session setting, since the parser has no argument for it; by default such lines are no JSON to it.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # A mark after the line shows that the line is one element, whatever brackets it holds.
    mark = F.xxhash64(line).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(',"'), mark, F.lit('"]')))
    staged = evaluate_once(lines, __w=wrapped)
    items = F.try_variant_get(F.col("__w"), "$", "array<variant>")
    obj = F.try_variant_get(F.col("__w"), "$[0]", "variant")
    one_object = (F.col("__w").isNotNull() & (F.size(items) == 2) & (F.try_variant_get(F.col("__w"), "$[1]", "string") == mark)
                  & F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False)))
    objects = evaluate_once(staged, __v=F.when(one_object, obj)).drop("__w")
    types_ok = None
    for f in schemas.POST_FIELDS.fields:
        ok = _field_ok(F.col("__v"), f.name)
        types_ok = ok if types_ok is None else types_ok & ok
    status = (F.when(F.col(line).isNull() | F.col(line).rlike(BLANK), F.lit("blank"))
               .when(F.col("__v").isNull(), F.lit("not_json"))
               .when(types_ok, F.lit("valid"))
               .otherwise(F.lit("bad_type")))
    return evaluate_once(objects, status=status)


def typed_fields(v: str = "__v") -> list[Column]:
    """The twelve post fields read from a parsed object."""
    return [F.try_variant_get(F.col(v), f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
            for f in schemas.POST_FIELDS.fields]


def ingest_post_dumps(post_lines: DataFrame) -> DataFrame:
    """Typed posts of the valid lines: dump_file, line_no and the twelve fields."""
    c = classify_lines(post_lines)
    return c.where(F.col("status") == "valid").select("dump_file", "line_no", *typed_fields())


def rejected_lines(post_lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not valid posts, unchanged, with the reason."""
    c = classify_lines(post_lines)
    return (c.where(F.col("status").isin("not_json", "bad_type"))
            .select("dump_file", "line_no", "line", F.col("status").alias("reason")))


def split_dump(post_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, rejects) from one classification of the lines."""
    c = classify_lines(post_lines)
    posts = c.where(F.col("status") == "valid").select("dump_file", "line_no", *typed_fields())
    rejects = (c.where(F.col("status").isin("not_json", "bad_type"))
               .select("dump_file", "line_no", "line", F.col("status").alias("reason")))
    return posts, rejects


def parsed_lines(post_lines: DataFrame) -> DataFrame:
    """Every non-blank line once: with the fields of a post, or with its text where it is none.

    Written by ``status``, the result is both the posts and the rejects from a single pass.
    """
    c = classify_lines(post_lines).where(F.col("status") != "blank")
    return c.select("dump_file", "line_no", F.when(F.col("status") != "valid", F.col("line")).alias("line"),
                    *typed_fields(), "status")


def parsed_posts(parsed: DataFrame) -> DataFrame:
    """The posts among ``parsed_lines``."""
    return parsed.where("status = 'valid'").select("dump_file", "line_no", *schemas.POST_FIELDS.fieldNames())


def dump_line_audit(post_lines: DataFrame) -> DataFrame:
    """Per dump file: lines, blank, valid, rejected, and lines already seen in an earlier file.

    A line is seen before when its exact text occurs in a file that sorts earlier.
    Lines are parsed and digested in one pass; only file, digest and status move on. Equal
    lines of a file are counted together first, so a very common line is one row a file.
    """
    lines = (classify_lines(post_lines)
             .select("dump_file", "status", F.when(F.col("status") != "blank", F.unhex(F.sha2("line", 256))).alias("digest"))
             .groupBy("dump_file", "status", "digest").agg(F.count(F.lit(1)).alias("n")))
    lines = materialize(lines)
    first_file = lines.where("digest is not null").groupBy("digest").agg(F.min("dump_file").alias("first_file"))
    joined = lines.join(first_file, "digest", "left")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    return joined.groupBy("dump_file").agg(
        F.sum("n").alias("n_lines"),
        total(F.col("status") == "blank").alias("n_blank"),
        total(F.col("status") == "valid").alias("n_valid"),
        total(F.col("status").isin("not_json", "bad_type")).alias("n_rejected"),
        total(F.coalesce(F.col("first_file") < F.col("dump_file"), F.lit(False))).alias("n_seen_before"))


DUMP_HOUR = r"(?:^|/)dumps/(\d{4})-(\d{2})-(\d{2})/(\d{2})/"


def dump_hour(path: str | Column = "dump_file") -> Column:
    """Start of the UTC hour a dump file covers, from its ``dumps/DATE/HOUR/`` path."""
    p = F.col(path) if isinstance(path, str) else path
    part = [F.regexp_extract(p, DUMP_HOUR, i).cast("int") for i in range(1, 5)]
    return F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0))


def late_dump_lines(post_lines: DataFrame) -> DataFrame:
    """Valid lines whose post time is over an hour older than their file's hour."""
    posts = ingest_post_dumps(post_lines)
    t = posts.select("dump_file", "line_no", post_time("timestamp").alias("post_time"),
                     dump_hour("dump_file").alias("__hour"))
    late = t.where(F.col("post_time").isNotNull() & F.col("__hour").isNotNull()
                   & (F.col("post_time") < F.col("__hour") - F.expr("INTERVAL 60 MINUTES")))
    lag = (F.col("__hour") - F.col("post_time")).cast("interval minute").cast("long")
    return late.select("dump_file", "line_no", "post_time", lag.alias("lag_minutes"))


__all__ = ["classify_lines", "ingest_post_dumps", "rejected_lines", "split_dump", "dump_line_audit",
           "late_dump_lines", "dump_hour", "hour_start"]
