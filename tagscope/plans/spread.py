"""How authors and tags move between places, where tags burst, and which tags go along with blocked ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import materialize
from ..functions.ranking import top_k_with_ties
from ..functions.sets import frequent_values
from ..functions.stats import log_likelihood_ratio
from ..functions.times import hour_start, post_time
from ..operators.geo import NON_USA, NOT_ENOUGH, resolve_location
from ..operators.posts import flag_blocked, kept_posts, tag_occurrences, tagged_posts
from ..sources.lookups import blocklist_tags
from .context import Tables


#: Microseconds in an hour. Differences are added up in microseconds, where sums are exact.
HOUR = 3.6e9

#: Posts of one author that are put in order in a single group, at most.
MOST_POSTS = 10_000


def _elapsed(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double")


def author_movements(spark: SparkSession, root: str, most_posts: int = MOST_POSTS) -> DataFrame:
    """Moves of authors from one location to the next, as an origin-destination table.

    An author's posts are put in order in one group, so that they are shuffled only once. Authors with more than
    ``most_posts`` are spread over as many groups as days; the days are then joined by their first and last post.
    """
    t = Tables(spark, root)
    busy = F.coalesce(F.col("name").isin(frequent_values(t.posts, "name", most_posts)), F.lit(False))
    posts = resolve_location(t.posts.select("name", "full_name", "timestamp"), t.state_codes)
    stops = lambda which: posts.where(which).select("name", post_time("timestamp").alias("at"), "location").where(
        F.col("at").isNotNull() & (F.col("location") != NOT_ENOUGH))
    moves = _moves(stops(~busy), "name")
    repeats = F.row_number().over(Window.partitionBy("name", "from_location", "to_location").orderBy("at"))
    by_move = moves.select("from_location", "to_location", F.lit(1).alias("n"), (repeats == 1).cast("int").alias("authors"), "elapsed")
    by_author = _busy_moves(stops(busy)).groupBy("from_location", "to_location", "name").agg(F.count(F.lit(1)).alias("n"), F.sum("elapsed").alias("elapsed"))
    return by_move.union(by_author.select("from_location", "to_location", "n", F.lit(1), "elapsed")).groupBy("from_location", "to_location").agg(
        F.sum("n").alias("n_moves"), F.sum("authors").alias("n_authors"), (F.sum("elapsed") / F.sum("n") / HOUR).alias("avg_hours"))


def _moves(stops: DataFrame, *group: str) -> DataFrame:
    """Neighbouring stops of a group with different locations. Copies of a stop are neighbours, so they add none."""
    before = Window.partitionBy(*group).orderBy("at", "location")
    pairs = stops.select("name", F.lag("at").over(before).alias("since"), F.lag("location").over(before).alias("from_location"), "at", F.col("location").alias("to_location"))
    return pairs.where("from_location <> to_location").withColumn("elapsed", _elapsed(F.col("since"), F.col("at")))


def _busy_moves(stops: DataFrame) -> DataFrame:
    """``_moves`` of each author, put in order by day."""
    days = stops.withColumn("day", F.to_date("at"))
    stop = F.struct("at", "location")
    ends = days.groupBy("name", "day").agg(F.min(stop).alias("first"), F.max(stop).alias("last"))
    between = ends.select("name", F.lag("last").over(Window.partitionBy("name").orderBy("day")).alias("last"), "first").where("last.location <> first.location")
    return _moves(days, "name", "day").select("name", "from_location", "to_location", "elapsed").union(between.select(
        "name", "last.location", "first.location", _elapsed(F.col("last.at"), F.col("first.at"))))


def _timed_posts(t: Tables) -> DataFrame:
    """Kept posts with a readable time ``at`` and their location."""
    kept = kept_posts(t.posts.select("hashTags", "name", "full_name", "timestamp"), t.blocked_tags)
    return resolve_location(kept.withColumn("at", post_time("timestamp")).where(F.col("at").isNotNull()), t.state_codes)


def trendsetting_locations(spark: SparkSession, root: str) -> DataFrame:
    """Which locations take up tags before others do, against what their share of mentions would give by chance."""
    mentions = tag_occurrences(_timed_posts(Tables(spark, root)).where(F.col("location") != NOT_ENOUGH), "location", "at")
    by_tag = Window.partitionBy("hashtag")  # one row for each location
    places = (mentions.groupBy("hashtag", "location").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.min("first").over(by_tag)).withColumn("total", F.sum("n").over(by_tag))
              .withColumn("places", F.count(F.lit(1)).over(by_tag)).where("places > 1"))
    found = places.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_tags"), F.count_if(F.col("first") == F.col("start")).alias("n_led"),
        F.sum(F.col("n") / F.col("total")).alias("expected_led"), (F.avg(_elapsed(F.col("start"), F.col("first"))) / HOUR).alias("avg_lag_hours"))
    return found.select("location", "n_tags", "n_led", "expected_led", (F.col("n_led") / F.col("expected_led")).alias("lead_ratio"), "avg_lag_hours")


def local_events(spark: SparkSession, root: str, min_authors: int = 3, times_usual: int = 5) -> DataFrame:
    """Runs of hours in which many times more people than usual use a tag in one state.

    Mentions are shuffled by tag, state and hour, and each hour's authors counted there. Hours with fewer than
    ``min_authors`` only add to the usual number, so they are one row of each group and their mentions aren't shuffled again.
    """
    posts = _timed_posts(Tables(spark, root)).withColumn("hour", hour_start("at"))
    span = posts.agg((F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")) + 1).alias("hours")).scalar()
    group = ["hashtag", "location"]
    mentions = tag_occurrences(posts.where(~F.col("location").isin(NON_USA, NOT_ENOUGH)), "location", "hour", "name").repartition(*group, "hour")
    mentions = materialize(mentions.withColumn("first", F.row_number().over(Window.partitionBy(*group, "hour", "name").orderBy("name")) == 1)
                           .withColumn("authors", F.count_if("first").over(Window.partitionBy(*group, "hour"))))
    many = F.col("authors") >= min_authors
    hours = (mentions.where("first").groupBy(*group, F.when(many, F.col("hour")).alias("hour")).agg(F.count(F.lit(1)).alias("authors"))
             .withColumn("all", F.sum("authors").over(Window.partitionBy(*group))).withColumn("span", span)
             .where(F.col("hour").isNotNull() & (F.col("authors") * F.col("span") >= times_usual * F.col("all"))))
    # Consecutive hours are equally far ahead of their rank.
    ranked = F.row_number().over(Window.partitionBy(*group).orderBy("hour"))
    runs = hours.withColumn("run", F.timestamp_diff("HOUR", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("hour")) - ranked)
    by_author = (mentions.where(many).join(runs.select(*group, "hour", "run", (F.col("all") / F.col("span")).alias("usual")), [*group, "hour"])
                 .groupBy(*group, "run", "usual", "name").agg(F.min("hour").alias("start"), F.max("hour").alias("end"), F.count(F.lit(1)).alias("n")))
    return by_author.groupBy(*group, "run", "usual").agg(
        F.min("start").alias("start_hour"), F.max("end").alias("end_hour"), F.count(F.lit(1)).alias("n_authors"),
        F.sum("n").alias("n_mentions")).select(*group, "start_hour", "end_hour", "n_authors", "n_mentions", "usual")


def blocklist_candidates(spark: SparkSession, root: str, k: int = 40) -> DataFrame:
    """Tags that share posts with blocked tags far more often than others do, as candidates for the blocklist."""
    t = Tables(spark, root)
    posts = flag_blocked(tagged_posts(t.posts.select("hashTags")), t.blocked_tags)
    n = lambda of: F.count(F.lit(1)).alias(of)
    lists = materialize(posts.groupBy(F.array_sort(F.array_distinct("tags")).alias("tags"), "blocked").agg(n("n")))
    blocked = lambda count: F.coalesce(F.sum(F.when(F.col("blocked"), F.col(count))), F.lit(0))
    rows = lists.agg(F.struct(F.sum("n").alias("all"), blocked("n").alias("blocked"))).scalar()
    tags = (lists.select("n", "blocked", F.explode("tags").alias("hashtag")).groupBy("hashtag")
            .agg(F.sum("n").alias("n_posts"), blocked("n").alias("n_blocked"))
            .join(blocklist_tags(t.blocked_tags), "hashtag", "left_anti").withColumn("rows", rows))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    more = exact("n_blocked") * exact("rows.all") > exact("rows.blocked") * exact("n_posts")
    scored = tags.where(more).select("hashtag", "n_posts", "n_blocked", (F.col("n_blocked") / F.col("n_posts")).alias("share"), log_likelihood_ratio(
        F.col("n_blocked"), F.col("n_posts"), F.col("rows.blocked"), F.col("rows.all")).alias("score"))
    return top_k_with_ties(materialize(scored), "score", k).select("hashtag", "n_posts", "n_blocked", "share", "score", "rank")
