"""Statistics of hashtags, top-tag posts, locations and time.

Top tags and selected posts are those of the trending corpus (k = 40, ties kept);
kept posts are tagged posts without a blocked tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import materialize
from ..functions.ranking import rank_desc, top_k_per_group, top_k_with_ties
from ..functions.sets import bounded_values
from ..functions.tags import tags_in
from ..functions.text import code_points, handles, tokens
from ..functions.times import post_time
from ..operators import posts as P
from ..operators import temporal as TM
from ..operators.geo import NON_USA, NOT_ENOUGH, location_kind, resolve_location
from ..operators.scoring import prepare_lexicon, ratio, sentiment_label, token_sums
from . import core
from .context import Tables


def selected_by_top_tag(t: Tables, cols: list[str]) -> DataFrame:
    """Selected posts rows, once per distinct top tag each carries, as ``hashtag`` + cols."""
    top, selected = core.corpus_stages(t)
    with_tags = P.with_tags(selected)
    values = bounded_values(top, "hashtag")
    if values is not None:
        return with_tags.select(*cols, F.explode(F.array_distinct(tags_in("tags", values))).alias("hashtag"))
    return (with_tags.select(*cols, F.explode(F.array_distinct("tags")).alias("hashtag"))
            .join(top.select("hashtag"), "hashtag", "left_semi"))


def favorites_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Likes of the selected posts of each top tag."""
    rows = selected_by_top_tag(Tables(spark, root), ["favorites"])
    return rows.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("favorites"), F.lit(0)).cast("long").alias("sum_favorites"),
        F.avg("favorites").alias("avg_favorites"),
        F.max("favorites").alias("max_favorites"))


def top_favorited_posts_per_tag(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most liked distinct posts of each top tag, ties kept."""
    rows = selected_by_top_tag(Tables(spark, root), ["post_id", "favorites"])
    per_post = (rows.where(F.col("favorites").isNotNull())
                .groupBy("hashtag", "post_id").agg(F.max("favorites").alias("favorites")))
    return top_k_per_group(per_post, ["hashtag"], "favorites", k).select("hashtag", "post_id", "favorites", "rank")


def reply_share_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of each top tag's selected posts that are replies."""
    rows = selected_by_top_tag(Tables(spark, root), ["replied_to"])
    rt = F.col("replied_to")
    is_reply = rt.isNotNull() & (F.regexp_replace(rt, r"^\s+|\s+$", "") != "") & (rt != "N/A")
    return (rows.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(is_reply).alias("n_replies"))
            .withColumn("share", ratio("n_replies", "n_posts")))


def language_mix_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Language mix of the selected posts of each top tag."""
    rows = selected_by_top_tag(Tables(spark, root), ["language"])
    counts = rows.groupBy("hashtag", "language").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("hashtag").agg(F.sum("n").alias("__total"))
    return counts.join(totals, "hashtag").select("hashtag", "language", "n", ratio("n", "__total").alias("share"))


def sensitive_share_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Share of each top tag's selected posts flagged possibly sensitive."""
    rows = selected_by_top_tag(Tables(spark, root), ["possibly_sensitive"])
    ps = F.col("possibly_sensitive")
    agg = rows.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"),
                                      F.count_if(ps).alias("n_sensitive"),
                                      F.count_if(ps.isNull()).alias("n_unknown"))
    known = F.col("n_posts") - F.col("n_unknown")
    return agg.withColumn("share", F.when(known > 0, F.col("n_sensitive") / known))


def obscene_post_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each top tag's selected posts containing an obscenity term."""
    t = Tables(spark, root)
    lex = prepare_lexicon(t.lexicon)
    rows = selected_by_top_tag(t, ["message"])
    if lex.obscenity_terms is not None:
        flagged = rows.withColumn("__obscene", F.exists(tokens("message"), lambda x: x.isin(lex.obscenity_terms))
                                  if lex.obscenity_terms else F.lit(False))
    else:
        keyed = rows.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
        hits = (keyed.select("__row", F.explode(tokens("message")).alias("term"))
                .join(lex.by_term.where(F.col("o_w").isNotNull()).select("term"), "term", "left_semi")
                .select("__row").distinct().withColumn("__obscene", F.lit(True)))
        flagged = keyed.join(hits, "__row", "left").fillna(False, ["__obscene"])
    return (flagged.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("__obscene").alias("n_obscene"))
            .withColumn("share", ratio("n_obscene", "n_posts")))


def tag_cooccurrence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts rows carrying both of two distinct top tags, per unordered pair.

    Rows are first reduced to their sets of distinct top tags with a count, so
    pairs are expanded once per distinct set rather than once per post.
    """
    t = Tables(spark, root)
    top, _ = core.corpus_stages(t)
    kept = P.kept_posts(t.posts, t.blocked_tags)
    values = bounded_values(top, "hashtag")
    if values is not None:
        sets = kept.select(F.array_sort(F.array_distinct(tags_in("tags", values))).alias("s"))
    else:
        keyed = kept.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
        sets = (keyed.select("__row", F.explode("tags").alias("hashtag"))
                .join(top.select("hashtag"), "hashtag", "left_semi")
                .groupBy("__row").agg(F.array_sort(F.collect_set("hashtag")).alias("s")).select("s"))
    grouped = sets.where(F.size("s") >= 2).groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    a = grouped.select("s", "w", F.posexplode("s").alias("i", "tag_a"))
    pairs = a.select("w", "tag_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("w").cast("long").alias("n_posts"))


def tag_cooccurrence_lift(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of top tags, ranked by how much more often they share a post than their own rates suggest.

    Lifts are ranked as exact fractions: long division gives 45 decimal places, more than
    two different fractions of such counts can have in common.
    """
    t = Tables(spark, root)
    rates = materialize(selected_by_top_tag(t, []).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))
    total = P.kept_posts(t.posts, t.blocked_tags).agg(F.count(F.lit(1))).scalar()
    rows = (tag_cooccurrence_pairs(spark, root).join(rates.toDF("tag_a", "n_a"), "tag_a").join(rates.toDF("tag_b", "n_b"), "tag_b")
            .withColumn("lift", F.col("n_posts").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b")))
            .withColumn("rest", F.col("n_posts").cast("decimal(22,0)"))
            .withColumn("both", (F.col("n_a").cast("decimal(19,0)") * F.col("n_b").cast("decimal(19,0)")).cast("decimal(22,0)")))
    places = ["place_1", "place_2", "place_3"]
    for place in places:
        rows = (rows.withColumn("rest", F.col("rest") * F.lit(10 ** 15).cast("decimal(16,0)"))
                .withColumn(place, F.expr("rest div both"))
                .withColumn("rest", (F.col("rest") % F.col("both")).cast("decimal(22,0)")))
    ranked = rank_desc(materialize(rows.withColumn("digits", F.struct(*places)).drop("rest", "both", *places)), "digits")
    return ranked.select("tag_a", "tag_b", "n_posts", "n_a", "n_b", "lift", F.ln("lift").alias("pmi"), "rank")


def tag_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings by letter case of every tag, over all posts rows."""
    t = Tables(spark, root)
    occ = t.posts.select(F.explode(F.array_compact("hashTags")).alias("form"))
    forms = occ.groupBy(F.lower("form").alias("hashtag"), "form").agg(F.count(F.lit(1)).alias("c"))
    return forms.groupBy("hashtag").agg(
        F.sum("c").cast("long").alias("n"),
        F.count(F.lit(1)).alias("n_forms"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("form"))).getField("form").alias("top_form"))


def tag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last use of every tag of kept posts."""
    t = Tables(spark, root)
    return TM.tag_first_seen(P.kept_posts(t.posts, t.blocked_tags))


def tag_author_reach(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct authors of every tag of kept posts."""
    t = Tables(spark, root)
    occ = P.tag_occurrences(P.kept_posts(t.posts, t.blocked_tags), "name")
    n = occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    authors = (occ.where(F.col("name").isNotNull()).select("hashtag", "name").distinct()
               .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_authors")))
    return (n.join(authors, "hashtag", "left")
            .select("hashtag", "n", F.coalesce("n_authors", F.lit(0)).cast("long").alias("n_authors")))


def top_mentioned_handles(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Handles most often mentioned with '@' in messages, top k with ties."""
    t = Tables(spark, root)
    counts = materialize(t.posts.select(F.explode(handles("message")).alias("handle"))
                         .groupBy("handle").agg(F.count(F.lit(1)).alias("n")))
    return top_k_with_ties(counts, "n", k).select("handle", "n", "rank")


def timestamp_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each posts row's timestamp text and its UTC post time."""
    t = Tables(spark, root)
    return t.posts.select("post_id", "timestamp", post_time("timestamp").alias("post_time"))


def daily_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per UTC day."""
    t = Tables(spark, root)
    return TM.daily_tag_counts(P.kept_posts(t.posts, t.blocked_tags)).select("day", "hashtag", "n")


def hourly_tag_windows(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per tumbling UTC hour."""
    t = Tables(spark, root)
    return TM.hourly_tag_windows(P.kept_posts(t.posts, t.blocked_tags)).select("window_start", "hashtag", "n")


def rising_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags whose daily mentions at least doubled, with ten or more mentions."""
    t = Tables(spark, root)
    return TM.rising_tags(TM.daily_tag_counts(P.kept_posts(t.posts, t.blocked_tags)))


def daily_tag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of each top tag per UTC day."""
    t = Tables(spark, root)
    m = core.mention_rows(t, extra=("timestamp",))
    dated = m.select("hashtag", F.to_date(post_time("timestamp")).alias("day"), "message").where(F.col("day").isNotNull())
    lex = prepare_lexicon(t.lexicon)
    sums = token_sums(dated, ["hashtag", "day"], "message", lex)
    return sums.select("hashtag", "day", F.col("n_rows").alias("n_mentions"), ratio("s_sum", "s_n").alias("score"))


def _located_posts(t: Tables) -> DataFrame:
    return resolve_location(t.posts, t.state_codes)


def message_length_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Message length statistics per resolved location."""
    t = Tables(spark, root)
    rows = _located_posts(t).select("location", code_points("message").alias("len"))
    return rows.groupBy("location").agg(F.count("len").alias("n_messages"), F.avg("len").alias("avg_length"),
                                        F.max("len").cast("long").alias("max_length"))


def location_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """All posts and kept posts per resolved location."""
    t = Tables(spark, root)
    flagged = P.flag_blocked(P.with_tags(t.posts), t.blocked_tags, "__blocked")
    rows = resolve_location(flagged, t.state_codes)
    kept = (F.size("tags") > 0) & ~F.col("__blocked")
    return rows.groupBy("location").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(kept).alias("n_kept"))


def unresolved_places(spark: SparkSession, root: str) -> DataFrame:
    """Place names resolving to no state, with their post counts."""
    t = Tables(spark, root)
    rows = resolve_location(t.posts.select("full_name"), t.state_codes)
    return (rows.where(F.col("location").isin(NON_USA, NOT_ENOUGH))
            .groupBy("full_name", "location").agg(F.count(F.lit(1)).alias("n_posts")))


def country_location_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose country field disagrees with the resolved location."""
    t = Tables(spark, root)
    rows = resolve_location(t.posts.select("country", "full_name"), t.state_codes)
    loc, country = F.col("location"), F.col("country")
    is_state = ~loc.isin(NON_USA, NOT_ENOUGH)
    mismatch = (((country == "United States") & (loc == NON_USA))
                | (is_state & country.isNotNull() & (country != "United States")))
    return rows.where(mismatch).groupBy("country", "location").agg(F.count(F.lit(1)).alias("n_posts"))


def place_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Posts by place type and kind of resolved location."""
    t = Tables(spark, root)
    rows = resolve_location(t.posts.select("place_type", "full_name"), t.state_codes)
    return rows.groupBy("place_type", location_kind("location").alias("kind")).agg(F.count(F.lit(1)).alias("n_posts"))


def tag_counts_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every tag in every resolved location."""
    t = Tables(spark, root)
    rows = resolve_location(P.kept_posts(t.posts, t.blocked_tags), t.state_codes)
    return rows.select("location", F.explode("tags").alias("hashtag")).groupBy("hashtag", "location").agg(
        F.count(F.lit(1)).alias("n"))


def top_tags_per_location(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most mentioned tags of every location, ties kept."""
    counts = tag_counts_by_location(spark, root)
    return top_k_per_group(counts, ["location"], "n", k).select("location", "hashtag", "n", "rank")


def state_sentiment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment per location over kept posts, each posts row once."""
    t = Tables(spark, root)
    rows = resolve_location(P.kept_posts(t.posts, t.blocked_tags).select("full_name", "message"), t.state_codes)
    lex = prepare_lexicon(t.lexicon)
    sums = token_sums(rows, ["location"], "message", lex)
    score = ratio("s_sum", "s_n")
    return sums.select("location", F.col("n_rows").alias("n_posts"), score.alias("score"),
                       sentiment_label(score).alias("label"))


def report_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and sentiment rolled up by hashtag, by location and in total.

    Sums are taken per (hashtag, location) first and then combined through
    grouping sets, since every measure is a ratio of additive sums.
    """
    t = Tables(spark, root)
    lex = prepare_lexicon(t.lexicon)
    sums = token_sums(core.mention_rows(t), ["hashtag", "location"], "message", lex)
    rolled = sums.groupingSets([["hashtag"], ["location"], []], "hashtag", "location").agg(
        F.sum("n_rows").cast("long").alias("n_mentions"),
        F.sum("s_sum").alias("s_sum"), F.sum("s_n").alias("s_n"),
        F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 1, "hashtag").when(F.col("__g") == 2, "location").otherwise("total")
    return rolled.select(level.alias("level"), "hashtag", "location", "n_mentions",
                         ratio("s_sum", "s_n").alias("sentiment_score"))


def dominant_emotion(spark: SparkSession, root: str) -> DataFrame:
    """Strongest emotion of each top-tag and location group."""
    t = Tables(spark, root)
    lex = prepare_lexicon(t.lexicon)
    sums = token_sums(core.mention_rows(t), ["hashtag", "location"], "message", lex)
    if isinstance(lex.labels, Column):
        found = sums.withColumn("best", F.array_max(F.map_values("emotions")))
        total = F.aggregate(F.map_values("emotions"), F.lit(0).cast("long"), lambda a, b: a + b)
        name = F.array_min(F.map_keys(F.map_filter("emotions", lambda _, weight: weight == F.col("best"))))
        return found.select("hashtag", "location", F.when(total > 0, name).alias("emotion"), ratio(F.coalesce("best", F.lit(0)), total).alias("share"))
    if not lex.labels:
        return sums.select("hashtag", "location", F.lit(None).cast("string").alias("emotion"), F.lit(0.0).alias("share"))
    e_cols = [F.col(f"e{i}") for i in range(len(lex.labels))]
    total = e_cols[0]
    for c in e_cols[1:]:
        total = total + c
    # labels are sorted, so the first label with the largest weight wins ties
    best = F.greatest(*e_cols) if len(e_cols) > 1 else e_cols[0]
    name = F.coalesce(*[F.when(c == best, F.lit(lab)) for c, lab in zip(e_cols, lex.labels)])
    return sums.select("hashtag", "location",
                       F.when(total > 0, name).alias("emotion"),
                       ratio(best, total).alias("share"))


def sentiment_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per top tag, how many of its locations read positive, negative or neutral."""
    s = core.sentiment_scores(spark, root)
    return s.groupBy("hashtag").agg(F.count_if(F.col("label") == "positive").alias("n_positive"),
                                    F.count_if(F.col("label") == "negative").alias("n_negative"),
                                    F.count_if(F.col("label") == "neutral").alias("n_neutral"))


def group_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and distinct tokens of each top-tag and location document."""
    from ..operators.scoring import token_counts
    return token_counts(core.mention_rows(Tables(spark, root)), ["hashtag", "location"], "message")


def top_terms_per_tag(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest tf-idf terms of each top tag's mention text, ties kept."""
    t = Tables(spark, root)
    m = core.mention_rows(t)
    tf = (m.select("hashtag", F.explode(tokens("message")).alias("term"))
          .groupBy("hashtag", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_tags = m.select("hashtag").distinct().agg(F.count(F.lit(1))).scalar()
    scored = tf.join(df, "term").withColumn("score", F.col("tf") * F.ln(n_tags / F.col("df")))
    return top_k_per_group(scored, ["hashtag"], "score", k).select("hashtag", "term", "tf", "score", "rank")
