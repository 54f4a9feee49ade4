"""The small lookup tables: tag blocklist, state dimension and scoring lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def load_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """Blocklist from a headerless CSV whose first column is the tag."""
    return spark.read.schema(schemas.BLOCKLIST).csv(path).select("hashtag")


def blocklist_tags(blocked: DataFrame) -> DataFrame:
    """Distinct non-null blocked tags; repeated entries change nothing."""
    return blocked.select("hashtag").where(F.col("hashtag").isNotNull()).distinct()


def load_states(spark: SparkSession, path: str) -> DataFrame:
    """State dimension from a headerless ``name,code`` CSV."""
    return (spark.read.schema(schemas.STATES).csv(path)
            .select(F.trim("name").alias("name"), F.trim("code").alias("code")))


def state_labels(states: DataFrame) -> DataFrame:
    """One row per state with its report label ``Name (CODE)``."""
    return (states.where(F.col("name").isNotNull() & F.col("code").isNotNull())
            .dropDuplicates(["name", "code"])
            .select("name", "code", F.concat(F.col("name"), F.lit(" ("), F.col("code"), F.lit(")")).alias("label")))


def lexicon_rows(lexicon: DataFrame) -> DataFrame:
    """Lexicon without repeated rows."""
    return (lexicon.where(F.col("term").isNotNull() & F.col("kind").isNotNull())
            .dropDuplicates(["kind", "term", "label"]))
