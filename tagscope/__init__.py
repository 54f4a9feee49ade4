"""Hashtag and location analytics over social posts, built on Spark DataFrames.

Posts are ranked by hashtag after blocklisted posts are dropped, place names are
resolved to US states, messages are grouped per (hashtag, location), scored with a
lexicon, and published as a report keyed by hashtag and location.
"""

__version__ = "0.1.0"
