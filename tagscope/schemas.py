"""Declared schemas of the inputs and outputs."""

from pyspark.sql import types as T

POST_FIELDS = T.StructType([
    T.StructField("favorites", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("replied_to", T.StringType()),
    T.StructField("hashTags", T.ArrayType(T.StringType())),
    T.StructField("full_name", T.StringType()),
    T.StructField("possibly_sensitive", T.BooleanType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

POST_COLUMNS = ["post_id"] + [f.name for f in POST_FIELDS.fields]

POSTS = T.StructType([T.StructField("post_id", T.LongType())] + POST_FIELDS.fields)

POST_LINES = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_LINES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("score_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BLOCKLIST = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("extra", T.StringType()),
])

STATES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

SERVING_COLUMNS = ["hashtag", "location", "obscenityoverall", "obscenitypure", "emotion", "sentiment"]

SERVING = T.StructType([T.StructField(c, T.StringType()) for c in SERVING_COLUMNS])

REPORT = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("sentiment", T.StructType([
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ])),
    T.StructField("obscenity_overall", T.DoubleType()),
    T.StructField("obscenity_pure", T.DoubleType()),
    T.StructField("emotion", T.MapType(T.StringType(), T.DoubleType())),
])

SCORE_ROWS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("score_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("obscenity_overall", T.DoubleType()),
    T.StructField("obscenity_pure", T.DoubleType()),
    T.StructField("emotion", T.MapType(T.StringType(), T.DoubleType())),
])
