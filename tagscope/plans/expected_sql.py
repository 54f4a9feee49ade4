"""Expected results as SQL (DuckDB dialect) for the deterministic queries.

Each constant is one self-contained query over views named after the input
tables. The test suite runs them in DuckDB and compares the results with the
Spark jobs of the same name. Shared steps are spelled out once as CTE text.
"""

# Lowercased tags without null elements, per posts row; kept posts have a tag
# and no blocked tag.
_KEPT = """
p AS (
  SELECT *, list_transform(list_filter(hashTags, lambda x: x IS NOT NULL), lambda x: lower(x)) AS tags
  FROM posts
),
blk AS (SELECT coalesce(list(DISTINCT hashtag), []::VARCHAR[]) AS l FROM blocked_tags WHERE hashtag IS NOT NULL),
kept AS (
  SELECT p.* FROM p, blk WHERE len(p.tags) > 0 AND NOT list_has_any(p.tags, blk.l)
),
occ AS (SELECT unnest(tags) AS hashtag, * EXCLUDE (tags) FROM kept),
counts AS (SELECT hashtag, count(*) AS n FROM occ GROUP BY hashtag),
ranked AS (SELECT hashtag, n, rank() OVER (ORDER BY n DESC) AS rank FROM counts),
top AS (SELECT hashtag, n, rank FROM ranked WHERE rank <= 40),
toplist AS (SELECT list(hashtag) AS l FROM top),
selected AS (SELECT kept.* FROM kept, toplist WHERE list_has_any(kept.tags, toplist.l))
"""

# Place resolution: first two comma parts stripped of white space.
_LOCATED = """
sl AS (SELECT DISTINCT name, code, name || ' (' || code || ')' AS label FROM state_codes
       WHERE name IS NOT NULL AND code IS NOT NULL),
parts AS (
  SELECT *,
    regexp_replace(string_split(full_name, ',')[1], '^\\s+|\\s+$', '', 'g') AS p0,
    regexp_replace(string_split(full_name, ',')[2], '^\\s+|\\s+$', '', 'g') AS p1
  FROM {src}
),
{name} AS (
  SELECT parts.* EXCLUDE (p0, p1),
    CASE WHEN full_name IS NULL OR strpos(full_name, ',') = 0 THEN 'Not enough information'
         WHEN length(p1) = 2 THEN coalesce((SELECT min(label) FROM sl WHERE sl.code = p1), 'Non-USA')
         ELSE coalesce((SELECT min(label) FROM sl WHERE sl.name = p0), 'Non-USA') END AS loc
  FROM parts
)
"""


def _located(src: str, name: str) -> str:
    return _LOCATED.replace("{src}", src).replace("{name}", name)


_MENTIONS = _KEPT + "," + _located("selected", "selloc") + """,
mentions AS (
  SELECT post_id, hashtag, loc AS location, replace(coalesce(message, ''), chr(10), ' ') AS message
  FROM (SELECT unnest(tags) AS hashtag, * EXCLUDE (tags) FROM selloc)
  WHERE hashtag IN (SELECT hashtag FROM top)
)
"""

HASHTAG_COUNTS = "WITH " + _KEPT + "SELECT hashtag, n, rank FROM ranked"

TOP_HASHTAGS = "WITH " + _KEPT + "SELECT hashtag, n, rank FROM top"

TRENDING_CORPUS = "WITH " + _KEPT + "SELECT hashtag, n FROM top"

SELECTED_POSTS = "WITH " + _KEPT + "SELECT * EXCLUDE (tags) FROM selected"

POST_LOCATIONS = "WITH " + _located("posts", "located") + "SELECT post_id, full_name, loc AS location FROM located"

TAG_MENTIONS = "WITH " + _MENTIONS + "SELECT post_id, hashtag, location, message FROM mentions"

REGIONAL_DOCUMENTS = "WITH " + _MENTIONS + """
SELECT hashtag, location, count(*) AS n_messages,
       string_agg(message || chr(10), '' ORDER BY post_id, message) AS document
FROM mentions GROUP BY hashtag, location
"""

# Tokens: maximal runs of Unicode letters, decimal digits and apostrophes of the
# lowercased text.
_TOKEN_RE = "'[\\p{L}\\p{Nd}'']+'"

_LEX = """
lex AS (SELECT DISTINCT kind, term, label, weight FROM lexicon WHERE term IS NOT NULL AND kind IS NOT NULL),
sent_w AS (SELECT term, sum(weight) AS w FROM lex WHERE kind = 'sentiment' GROUP BY term),
obs_w AS (SELECT term, sum(weight) AS w FROM lex WHERE kind = 'obscenity' GROUP BY term),
emo_w AS (SELECT term, label, sum(weight) AS w FROM lex WHERE kind = 'emotion' AND label IS NOT NULL GROUP BY term, label),
labels AS (SELECT DISTINCT label FROM emo_w)
"""

# Per-group sums over the mentions of top tags.
_GROUP_SUMS = _MENTIONS + "," + _LEX + f""",
toks AS (SELECT hashtag, location, unnest(regexp_extract_all(lower(message), {_TOKEN_RE})) AS tok FROM mentions),
groups AS (SELECT hashtag, location, count(*) AS n_messages FROM mentions GROUP BY ALL),
ntok AS (SELECT hashtag, location, count(*) AS n_tokens, count(DISTINCT tok) AS n_distinct FROM toks GROUP BY ALL),
ssum AS (SELECT hashtag, location, sum(w) AS s_sum, count(*) AS s_n FROM toks JOIN sent_w ON tok = term GROUP BY ALL),
osum AS (SELECT hashtag, location, sum(w) AS o_sum, count(*) AS o_n FROM toks JOIN obs_w ON tok = term GROUP BY ALL),
esum AS (SELECT hashtag, location, label, sum(w) AS w FROM toks JOIN emo_w ON tok = term GROUP BY ALL),
egrid AS (
  SELECT g.hashtag, g.location, l.label, coalesce(e.w, 0) AS w,
         sum(coalesce(e.w, 0)) OVER (PARTITION BY g.hashtag, g.location) AS total
  FROM groups g CROSS JOIN labels l LEFT JOIN esum e USING (hashtag, location, label)
),
emap AS (
  SELECT hashtag, location,
         map_from_entries(list(struct_pack(k := label, v := CASE WHEN total > 0 THEN w / total ELSE 0.0 END))) AS emotion
  FROM egrid GROUP BY ALL
),
scored AS (
  SELECT g.hashtag, g.location, g.n_messages,
         coalesce(n.n_tokens, 0) AS n_tokens, coalesce(n.n_distinct, 0) AS n_distinct,
         coalesce(s.s_sum, 0) AS s_sum, coalesce(s.s_n, 0) AS s_n,
         coalesce(o.o_sum, 0) AS o_sum, coalesce(o.o_n, 0) AS o_n,
         CASE WHEN coalesce(s.s_n, 0) > 0 THEN s.s_sum / s.s_n ELSE 0.0 END AS score,
         coalesce(em.emotion, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS emotion
  FROM groups g
  LEFT JOIN ntok n USING (hashtag, location) LEFT JOIN ssum s USING (hashtag, location)
  LEFT JOIN osum o USING (hashtag, location) LEFT JOIN emap em USING (hashtag, location)
)
"""

_LABEL = "CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END"

SENTIMENT_SCORES = "WITH " + _GROUP_SUMS + f"SELECT hashtag, location, score, {_LABEL} AS label FROM scored"

OBSCENITY_SCORES = "WITH " + _GROUP_SUMS + """
SELECT hashtag, location, n_tokens, o_n AS n_matched,
       CASE WHEN n_tokens > 0 THEN o_sum / n_tokens ELSE 0.0 END AS obscenity_overall,
       CASE WHEN o_n > 0 THEN o_sum / o_n ELSE 0.0 END AS obscenity_pure
FROM scored
"""

EMOTION_SCORES = "WITH " + _GROUP_SUMS + "SELECT hashtag, location, emotion FROM scored"

REGIONAL_REPORT = "WITH " + _GROUP_SUMS + f"""
SELECT hashtag, location, struct_pack(score := score, label := {_LABEL}) AS sentiment,
       CASE WHEN n_tokens > 0 THEN o_sum / n_tokens ELSE 0.0 END AS obscenity_overall,
       CASE WHEN o_n > 0 THEN o_sum / o_n ELSE 0.0 END AS obscenity_pure,
       emotion
FROM scored
"""

TAG_LOCATION_REPORT = REGIONAL_REPORT

GROUP_TOKEN_COUNTS = "WITH " + _GROUP_SUMS + "SELECT hashtag, location, n_tokens, n_distinct FROM scored"

DOMINANT_EMOTION = "WITH " + _GROUP_SUMS + """,
best AS (
  SELECT hashtag, location, arg_min(label, struct_pack(nw := -w, label := label)) AS emotion, max(w) AS w, max(total) AS total
  FROM egrid GROUP BY ALL
)
SELECT s.hashtag, s.location, CASE WHEN b.total > 0 THEN b.emotion END AS emotion,
       CASE WHEN b.total > 0 THEN b.w / b.total ELSE 0.0 END AS share
FROM scored s LEFT JOIN best b USING (hashtag, location)
"""

SENTIMENT_LABEL_DISTRIBUTION = "WITH " + _GROUP_SUMS + f"""
SELECT hashtag, count(*) FILTER (WHERE {_LABEL} = 'positive') AS n_positive,
       count(*) FILTER (WHERE {_LABEL} = 'negative') AS n_negative,
       count(*) FILTER (WHERE {_LABEL} = 'neutral') AS n_neutral
FROM scored GROUP BY hashtag
"""

REPORT_ROLLUPS = "WITH " + _GROUP_SUMS + """
SELECT CASE WHEN GROUPING(hashtag) = 0 THEN 'hashtag' WHEN GROUPING(location) = 0 THEN 'location' ELSE 'total' END AS level,
       hashtag, location, sum(n_messages) AS n_mentions,
       CASE WHEN sum(s_n) > 0 THEN sum(s_sum) / sum(s_n) ELSE 0.0 END AS sentiment_score
FROM scored GROUP BY GROUPING SETS ((hashtag), (location), ())
"""

GROUP_DOCUMENTS = "WITH " + _KEPT + "," + _located("kept", "keptloc") + """,
m AS (SELECT post_id, unnest(tags) AS hashtag, loc AS location,
             replace(coalesce(message, ''), chr(10), ' ') AS message FROM keptloc)
SELECT hashtag, location, count(*) AS n_messages,
       string_agg(message || chr(10), '' ORDER BY post_id, message) AS document
FROM m GROUP BY hashtag, location
"""

BLOCKED_POSTS = """
WITH p AS (
  SELECT *, list_transform(list_filter(hashTags, lambda x: x IS NOT NULL), lambda x: lower(x)) AS tags FROM posts
),
b AS (SELECT DISTINCT hashtag FROM blocked_tags WHERE hashtag IS NOT NULL),
occ AS (SELECT post_id, name, unnest(tags) AS t, generate_subscripts(tags, 1) AS pos FROM p),
hit AS (SELECT post_id, t, min(pos) AS pos FROM occ WHERE t IN (SELECT hashtag FROM b) GROUP BY ALL),
m AS (SELECT post_id, list(t ORDER BY pos, t) AS matched FROM hit GROUP BY post_id),
r AS (
  SELECT post_id, count(*) AS n_rows, min(name) FILTER (WHERE len(list_intersect(tags, (SELECT list(hashtag) FROM b))) > 0) AS name
  FROM p GROUP BY post_id
)
SELECT r.post_id, r.name, r.n_rows, m.matched FROM r JOIN m USING (post_id)
"""

BLOCKLIST_HIT_COUNTS = """
WITH p AS (
  SELECT list_transform(list_filter(hashTags, lambda x: x IS NOT NULL), lambda x: lower(x)) AS tags FROM posts
),
b AS (SELECT DISTINCT hashtag FROM blocked_tags WHERE hashtag IS NOT NULL),
per AS (
  SELECT b.hashtag, len(list_filter(p.tags, lambda x: x = b.hashtag)) AS k FROM p CROSS JOIN b
)
SELECT hashtag, count(*) FILTER (WHERE k > 0) AS n_posts, sum(k) AS n_occurrences FROM per GROUP BY hashtag
"""

_SEL_TAG = _KEPT + """,
seltag AS (
  SELECT s.* EXCLUDE (tags), u.hashtag
  FROM selected s, (SELECT unnest(list_distinct(s.tags)) AS hashtag) u
  WHERE u.hashtag IN (SELECT hashtag FROM top)
)
"""

FAVORITES_BY_TAG = "WITH " + _SEL_TAG + """
SELECT hashtag, count(*) AS n_posts, coalesce(sum(favorites), 0) AS sum_favorites,
       avg(favorites) AS avg_favorites, max(favorites) AS max_favorites
FROM seltag GROUP BY hashtag
"""

TOP_FAVORITED_POSTS_PER_TAG = "WITH " + _SEL_TAG + """,
pp AS (SELECT hashtag, post_id, max(favorites) AS favorites FROM seltag WHERE favorites IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY hashtag ORDER BY favorites DESC) AS rank FROM pp)
SELECT hashtag, post_id, favorites, rank FROM r WHERE rank <= 3
"""

REPLY_SHARE_PER_TAG = "WITH " + _SEL_TAG + """,
a AS (
  SELECT hashtag, count(*) AS n_posts,
         count(*) FILTER (WHERE replied_to IS NOT NULL AND regexp_replace(replied_to, '^\\s+|\\s+$', '', 'g') <> ''
                          AND replied_to <> 'N/A') AS n_replies
  FROM seltag GROUP BY hashtag
)
SELECT hashtag, n_posts, n_replies, n_replies / n_posts AS share FROM a
"""

LANGUAGE_MIX_PER_TAG = "WITH " + _SEL_TAG + """,
a AS (SELECT hashtag, language, count(*) AS n FROM seltag GROUP BY ALL)
SELECT hashtag, language, n, n / sum(n) OVER (PARTITION BY hashtag) AS share FROM a
"""

SENSITIVE_SHARE_PER_TAG = "WITH " + _SEL_TAG + """,
a AS (
  SELECT hashtag, count(*) AS n_posts, count(*) FILTER (WHERE possibly_sensitive) AS n_sensitive,
         count(*) FILTER (WHERE possibly_sensitive IS NULL) AS n_unknown
  FROM seltag GROUP BY hashtag
)
SELECT *, CASE WHEN n_posts - n_unknown > 0 THEN n_sensitive / (n_posts - n_unknown) END AS share FROM a
"""

OBSCENE_POST_SHARE = "WITH " + _SEL_TAG + "," + _LEX + f""",
f AS (
  SELECT hashtag, coalesce(list_has_any(regexp_extract_all(lower(coalesce(message, '')), {_TOKEN_RE}),
                                         (SELECT list(term) FROM obs_w)), false) AS obscene
  FROM seltag
)
SELECT hashtag, count(*) AS n_posts, count(*) FILTER (WHERE obscene) AS n_obscene,
       count(*) FILTER (WHERE obscene) / count(*) AS share
FROM f GROUP BY hashtag
"""

TAG_COOCCURRENCE_PAIRS = "WITH " + _KEPT + """,
s AS (SELECT list_sort(list_intersect(list_distinct(tags), toplist.l)) AS t FROM kept, toplist),
e AS (SELECT t, unnest(generate_series(1, len(t))) AS i FROM s WHERE len(t) >= 2),
pr AS (SELECT t[i] AS tag_a, unnest(t[i + 1:]) AS tag_b FROM e)
SELECT tag_a, tag_b, count(*) AS n_posts FROM pr GROUP BY ALL
"""

TAG_COOCCURRENCE_LIFT = "WITH " + _KEPT + """,
held AS (SELECT row_number() OVER () AS r, list_distinct(tags) AS t FROM kept),
one AS (SELECT r, unnest(t) AS tag FROM held),
of_top AS (SELECT r, tag FROM one WHERE tag IN (SELECT hashtag FROM top)),
rate AS (SELECT tag, count(*) AS n FROM of_top GROUP BY tag),
pr AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts FROM of_top a JOIN of_top b ON a.r = b.r AND a.tag < b.tag GROUP BY ALL),
f AS (SELECT pr.*, a.n AS n_a, b.n AS n_b FROM pr JOIN rate a ON a.tag = tag_a JOIN rate b ON b.tag = tag_b),
l AS (SELECT *, n_posts * (SELECT count(*) FROM kept) / (n_a * n_b) AS lift FROM f)
SELECT *, ln(lift) AS pmi,
  1 + (SELECT count(*) FROM f o WHERE o.n_posts::HUGEINT * l.n_a * l.n_b > l.n_posts::HUGEINT * o.n_a * o.n_b) AS rank
FROM l
"""

TAG_CASE_VARIANTS = """
WITH o AS (SELECT unnest(list_filter(hashTags, lambda x: x IS NOT NULL)) AS form FROM posts),
f AS (SELECT lower(form) AS hashtag, form, count(*) AS c FROM o GROUP BY ALL)
SELECT hashtag, sum(c) AS n, count(*) AS n_forms, arg_min(form, struct_pack(nc := -c, form := form)) AS top_form
FROM f GROUP BY hashtag
"""

TAG_AUTHOR_REACH = "WITH " + _KEPT + """
SELECT hashtag, count(*) AS n, count(DISTINCT name) AS n_authors FROM occ GROUP BY hashtag
"""

TOP_MENTIONED_HANDLES = """
WITH h AS (
  SELECT lower(unnest(regexp_extract_all(coalesce(message, ''), '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1))) AS handle
  FROM posts
),
c AS (SELECT handle, count(*) AS n FROM h GROUP BY handle),
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rank FROM c)
SELECT handle, n, rank FROM r WHERE rank <= 20
"""

_LOC_POSTS = _located("posts", "lp")

MESSAGE_LENGTH_BY_LOCATION = "WITH " + _LOC_POSTS + """
SELECT loc AS location, count(message) AS n_messages, avg(length(message)) AS avg_length,
       max(length(message)) AS max_length
FROM lp GROUP BY loc
"""

UNRESOLVED_PLACES = "WITH " + _LOC_POSTS + """
SELECT full_name, loc AS location, count(*) AS n_posts FROM lp
WHERE loc IN ('Non-USA', 'Not enough information') GROUP BY ALL
"""

COUNTRY_LOCATION_MISMATCH = "WITH " + _LOC_POSTS + """
SELECT country, loc AS location, count(*) AS n_posts FROM lp
WHERE (country = 'United States' AND loc = 'Non-USA')
   OR (loc NOT IN ('Non-USA', 'Not enough information') AND country IS NOT NULL AND country <> 'United States')
GROUP BY ALL
"""

PLACE_TYPE_BREAKDOWN = "WITH " + _LOC_POSTS + """
SELECT place_type, CASE WHEN loc IN ('Non-USA', 'Not enough information') THEN loc ELSE 'state' END AS kind,
       count(*) AS n_posts
FROM lp GROUP BY ALL
"""

LOCATION_POST_COUNTS = "WITH " + _KEPT + "," + _located("p", "lp2") + """
SELECT loc AS location, count(*) AS n_posts,
       count(*) FILTER (WHERE len(tags) > 0 AND NOT list_has_any(tags, (SELECT l FROM blk))) AS n_kept
FROM lp2 GROUP BY loc
"""

TAG_COUNTS_BY_LOCATION = "WITH " + _KEPT + "," + _located("kept", "kl") + """,
o AS (SELECT unnest(tags) AS hashtag, loc AS location FROM kl)
SELECT hashtag, location, count(*) AS n FROM o GROUP BY ALL
"""

TOP_TAGS_PER_LOCATION = "WITH " + _KEPT + "," + _located("kept", "kl") + """,
o AS (SELECT unnest(tags) AS hashtag, loc AS location FROM kl),
c AS (SELECT hashtag, location, count(*) AS n FROM o GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY location ORDER BY n DESC) AS rank FROM c)
SELECT location, hashtag, n, rank FROM r WHERE rank <= 5
"""

STATE_SENTIMENT_ROLLUP = "WITH " + _KEPT + "," + _located("kept", "kl") + "," + _LEX + f""",
rows AS (SELECT row_number() OVER () AS rid, loc, coalesce(message, '') AS message FROM kl),
toks AS (SELECT rid, loc, unnest(regexp_extract_all(lower(message), {_TOKEN_RE})) AS tok FROM rows),
s AS (SELECT loc, sum(w) AS s_sum, count(*) AS s_n FROM toks JOIN sent_w ON tok = term GROUP BY loc),
n AS (SELECT loc, count(*) AS n_posts FROM rows GROUP BY loc),
j AS (SELECT n.loc AS location, n_posts, CASE WHEN coalesce(s_n, 0) > 0 THEN s_sum / s_n ELSE 0.0 END AS score
      FROM n LEFT JOIN s USING (loc))
SELECT location, n_posts, score, {_LABEL} AS label FROM j
"""

TOP_TERMS_PER_TAG = "WITH " + _MENTIONS + f""",
toks AS (SELECT hashtag, unnest(regexp_extract_all(lower(message), {_TOKEN_RE})) AS term FROM mentions),
tf AS (SELECT hashtag, term, count(*) AS tf FROM toks GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
nt AS (SELECT count(DISTINCT hashtag) AS n FROM mentions),
sc AS (SELECT hashtag, term, tf, tf * ln(nt.n / df) AS score FROM tf JOIN df USING (term), nt),
r AS (SELECT *, rank() OVER (PARTITION BY hashtag ORDER BY score DESC) AS rank FROM sc)
SELECT hashtag, term, tf, score, rank FROM r WHERE rank <= 10
"""

DUPLICATE_POST_IDS = """
WITH v AS (SELECT post_id, favorites, count(*) AS c FROM posts GROUP BY ALL),
d AS (SELECT post_id, count(*) AS n_rows, count(DISTINCT posts) AS n_versions,
             min(favorites) AS min_favorites, max(favorites) AS max_favorites
      FROM posts GROUP BY post_id)
SELECT * FROM d WHERE n_rows >= 2
"""

_NORMAL = "regexp_replace(regexp_replace(lower(message), '\\s+', ' ', 'g'), '^ | $', '', 'g')"

REPEATED_MESSAGES = f"""
WITH n AS (SELECT {_NORMAL} AS message, post_id, name FROM posts)
SELECT message, count(DISTINCT post_id) AS n_posts, count(DISTINCT name) AS n_authors
FROM n WHERE message IS NOT NULL AND message <> '' GROUP BY message HAVING count(DISTINCT post_id) >= 2
"""

BOT_LIKE_AUTHORS = f"""
WITH n AS (SELECT name, post_id, {_NORMAL} AS text FROM posts WHERE name IS NOT NULL),
a AS (SELECT name, count(DISTINCT post_id) AS n_posts FROM n GROUP BY name HAVING count(DISTINCT post_id) >= 50),
t AS (SELECT DISTINCT name, text, post_id FROM n WHERE text IS NOT NULL AND text <> ''),
shared AS (SELECT name, text FROM t GROUP BY ALL HAVING count(*) >= 2),
rep AS (SELECT name, count(DISTINCT post_id) AS n_repeats FROM t JOIN shared USING (name, text) GROUP BY name),
j AS (SELECT a.name, a.n_posts, coalesce(rep.n_repeats, 0) AS n_repeats,
             coalesce(rep.n_repeats, 0) / a.n_posts AS repeat_share FROM a LEFT JOIN rep USING (name))
SELECT * FROM j WHERE repeat_share >= 0.5
"""

CONSENSUS_LABELS = """
WITH c AS (SELECT post_id, label, count(*) AS c FROM sentiment_labels WHERE label IS NOT NULL GROUP BY ALL),
a AS (SELECT post_id, sum(c) AS n_labels, max(c) AS top FROM c GROUP BY post_id),
w AS (SELECT c.post_id, count(*) AS n_top, min(label) AS label FROM c JOIN a ON c.post_id = a.post_id AND c.c = a.top
      GROUP BY c.post_id)
SELECT a.post_id, a.n_labels, CASE WHEN w.n_top = 1 THEN w.label END AS label, a.top / a.n_labels AS agreement
FROM a JOIN w USING (post_id)
"""

# UTC post time: local-time form with a fixed zone offset, or ISO form ending in Z.
_POST_TIME = """
CASE
  WHEN regexp_full_match(coalesce(timestamp, ''),
         '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9] (UTC|GMT|EST|CST|MST|PST) [0-9]{4}')
  THEN try_strptime(substr(timestamp, 5, 15) || ' ' || substr(timestamp, 25, 4), '%b %d %H:%M:%S %Y')
       - to_hours(CASE substr(timestamp, 21, 3) WHEN 'EST' THEN -5 WHEN 'CST' THEN -6 WHEN 'MST' THEN -7
                                                WHEN 'PST' THEN -8 ELSE 0 END)
  WHEN regexp_full_match(coalesce(timestamp, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](\\.[0-9]+)?Z')
  THEN try_strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S')
       + to_microseconds(coalesce(TRY_CAST(rpad(substr(regexp_extract(timestamp, '\\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT), 0))
END
"""

TIMESTAMP_PARSE_AUDIT = f"SELECT post_id, timestamp, {_POST_TIME} AS post_time FROM posts"

_KEPT_TIME = _KEPT + f""",
kt AS (SELECT *, {_POST_TIME} AS post_time FROM kept),
tocc AS (SELECT post_time, unnest(tags) AS hashtag FROM kt)
"""

DAILY_TAG_COUNTS = "WITH " + _KEPT_TIME + """
SELECT CAST(post_time AS DATE) AS day, hashtag, count(*) AS n FROM tocc WHERE post_time IS NOT NULL GROUP BY ALL
"""

HOURLY_TAG_WINDOWS = "WITH " + _KEPT_TIME + """
SELECT date_trunc('hour', post_time) AS window_start, hashtag, count(*) AS n
FROM tocc WHERE post_time IS NOT NULL GROUP BY ALL
"""

RISING_TAGS = "WITH " + _KEPT_TIME + """,
d AS (SELECT CAST(post_time AS DATE) AS day, hashtag, count(*) AS n FROM tocc WHERE post_time IS NOT NULL GROUP BY ALL),
j AS (SELECT a.day, a.hashtag, a.n, coalesce(b.n, 0) AS prev_n FROM d a
      LEFT JOIN d b ON b.hashtag = a.hashtag AND b.day = a.day - INTERVAL 1 DAY)
SELECT * FROM j WHERE n >= 10 AND n >= 2 * prev_n
"""

TAG_FIRST_SEEN = "WITH " + _KEPT_TIME + """
SELECT hashtag, count(*) AS n, min(post_time) AS first_seen, max(post_time) AS last_seen FROM tocc GROUP BY hashtag
"""

AUTHOR_ACTIVITY = f"""
SELECT name, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
       coalesce(sum(len(list_filter(hashTags, lambda x: x IS NOT NULL))), 0) AS n_tags,
       min({_POST_TIME}) AS first_post, max({_POST_TIME}) AS last_post
FROM posts GROUP BY name
"""

DAILY_TAG_SENTIMENT = "WITH " + _KEPT + "," + _located("selected", "selloc") + "," + _LEX + f""",
m AS (
  SELECT row_number() OVER () AS rid, hashtag, CAST(({_POST_TIME}) AS DATE) AS day,
         replace(coalesce(message, ''), chr(10), ' ') AS message
  FROM (SELECT unnest(tags) AS hashtag, * EXCLUDE (tags) FROM selloc)
  WHERE hashtag IN (SELECT hashtag FROM top)
),
md AS (SELECT * FROM m WHERE day IS NOT NULL),
toks AS (SELECT hashtag, day, unnest(regexp_extract_all(lower(message), {_TOKEN_RE})) AS tok FROM md),
s AS (SELECT hashtag, day, sum(w) AS s_sum, count(*) AS s_n FROM toks JOIN sent_w ON tok = term GROUP BY ALL),
n AS (SELECT hashtag, day, count(*) AS n_mentions FROM md GROUP BY ALL)
SELECT hashtag, day, n_mentions, CASE WHEN coalesce(s_n, 0) > 0 THEN s_sum / s_n ELSE 0.0 END AS score
FROM n LEFT JOIN s USING (hashtag, day)
"""

STALE_REPORT_ROWS = "WITH " + _MENTIONS + """,
g AS (SELECT DISTINCT regexp_replace(hashtag, '[^A-Za-z0-9 .]', '', 'g') AS hashtag,
                      regexp_replace(location, '[^A-Za-z0-9 .]', '', 'g') AS location FROM mentions)
SELECT r.* FROM report_current r WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.hashtag = r.hashtag AND g.location = r.location)
"""

LOCATION_TREND_REPORT = "WITH " + _KEPT + "," + _located("selected", "selloc") + "," + _LEX + f""",
m AS (
  SELECT row_number() OVER () AS rid, hashtag, loc AS location, CAST(({_POST_TIME}) AS DATE) AS day, coalesce(message, '') AS message
  FROM (SELECT unnest(tags) AS hashtag, * EXCLUDE (tags) FROM selloc)
  WHERE hashtag IN (SELECT hashtag FROM top)
),
toks AS (SELECT location, day, hashtag, unnest(regexp_extract_all(lower(message), {_TOKEN_RE})) AS tok FROM m),
s AS (SELECT location, day, hashtag, sum(w) / count(*) AS score FROM toks JOIN sent_w ON tok = term GROUP BY ALL),
n AS (SELECT location, day, hashtag, count(*) AS n_mentions FROM m WHERE day IS NOT NULL GROUP BY ALL)
SELECT location, day, hashtag, n_mentions, coalesce(score, 0.0) AS score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM n LEFT JOIN s USING (location, day, hashtag)
"""

DISTINCTIVE_TAGS_PER_LOCATION = "WITH " + _KEPT + "," + _located("kept", "kl") + """,
o AS (SELECT unnest(tags) AS hashtag, loc AS location FROM kl),
c AS (SELECT hashtag, location, count(*)::DOUBLE AS n FROM o GROUP BY ALL),
m AS (SELECT *, sum(n) OVER (PARTITION BY hashtag) AS t, sum(n) OVER (PARTITION BY location) AS l, sum(n) OVER () AS g FROM c),
s AS (
  SELECT *, t * l / g AS expected, 2 * (n * ln(n / (t * l / g))
    + CASE WHEN t > n THEN (t - n) * ln((t - n) / (t * (g - l) / g)) ELSE 0 END
    + CASE WHEN l > n THEN (l - n) * ln((l - n) / ((g - t) * l / g)) ELSE 0 END
    + CASE WHEN g - t - l + n > 0 THEN (g - t - l + n) * ln((g - t - l + n) / ((g - t) * (g - l) / g)) ELSE 0 END) AS score
  FROM m WHERE n > t * l / g
)
SELECT location, hashtag, n::BIGINT AS n, expected, score, rank() OVER (PARTITION BY location ORDER BY score DESC) AS rank
FROM s QUALIFY rank <= 10
"""

INFERRED_POST_LOCATIONS = "WITH " + _located("posts", "located") + """,
c AS (SELECT name, loc, count(*) AS n FROM located WHERE loc <> 'Not enough information' GROUP BY ALL),
h AS (SELECT name, loc AS home FROM c QUALIFY 2 * n > sum(n) OVER (PARTITION BY name))
SELECT post_id, name, CASE WHEN loc = 'Not enough information' THEN coalesce(home, loc) ELSE loc END AS location,
       loc = 'Not enough information' AND home IS NOT NULL AS inferred
FROM located LEFT JOIN h USING (name)
"""

LEXICON_SENTIMENT_CHECK = "WITH human AS (" + CONSENSUS_LABELS + ")," + _LEX + f""",
m AS (SELECT post_id, label AS human_label, message FROM posts JOIN human USING (post_id) WHERE label IS NOT NULL),
toks AS (SELECT post_id, unnest(regexp_extract_all(lower(message), {_TOKEN_RE})) AS tok FROM m),
s AS (SELECT post_id, sum(w) AS s_sum FROM toks JOIN sent_w ON tok = term GROUP BY ALL),
r AS (SELECT DISTINCT post_id, human_label,
             CASE WHEN s_sum > 0 THEN 'positive' WHEN s_sum < 0 THEN 'negative' ELSE 'neutral' END AS lexicon_label
      FROM m LEFT JOIN s USING (post_id)),
g AS (SELECT human_label, lexicon_label, count(*) AS n_posts FROM r GROUP BY ALL)
SELECT *, n_posts / sum(n_posts) OVER (PARTITION BY human_label) AS share FROM g
"""

_LOCATED_TIME = _located("posts", "located") + f""",
stops AS (SELECT DISTINCT name, {_POST_TIME} AS ts, loc FROM located
          WHERE loc <> 'Not enough information' AND {_POST_TIME} IS NOT NULL)
"""

AUTHOR_MOVEMENTS = "WITH " + _LOCATED_TIME + """,
m AS (SELECT name, loc, ts, lag(loc) OVER w AS before, lag(ts) OVER w AS since FROM stops WINDOW w AS (PARTITION BY name ORDER BY ts, loc))
SELECT before AS from_location, loc AS to_location, count(*) AS n_moves, count(DISTINCT name) AS n_authors,
       avg(epoch_us(ts) - epoch_us(since)) / 3.6e9 AS avg_hours
FROM m WHERE before <> loc GROUP BY ALL
"""

_TIMED_MENTIONS = _KEPT + "," + _located("kept", "kl") + f""",
timed AS (SELECT *, {_POST_TIME} AS ts FROM kl WHERE {_POST_TIME} IS NOT NULL),
tm AS (SELECT unnest(tags) AS hashtag, loc AS location, ts, name FROM timed)
"""

TRENDSETTING_LOCATIONS = "WITH " + _TIMED_MENTIONS + """,
g AS (SELECT hashtag, location, min(ts) AS first, count(*) AS n FROM tm WHERE location <> 'Not enough information' GROUP BY ALL),
s AS (SELECT *, min(first) OVER w AS start, n / sum(n) OVER w AS part FROM g
      WINDOW w AS (PARTITION BY hashtag) QUALIFY count(*) OVER w > 1)
SELECT location, count(*) AS n_tags, count(*) FILTER (first = start) AS n_led, sum(part) AS expected_led,
       count(*) FILTER (first = start) / sum(part) AS lead_ratio, avg(epoch_us(first) - epoch_us(start)) / 3.6e9 AS avg_lag_hours
FROM s GROUP BY location
"""

LOCAL_EVENTS = "WITH " + _TIMED_MENTIONS + """,
u AS (SELECT *, date_trunc('hour', ts) AS hour FROM tm WHERE location NOT IN ('Non-USA', 'Not enough information')),
h AS (SELECT date_diff('hour', min(date_trunc('hour', ts)), max(date_trunc('hour', ts))) + 1 AS h FROM timed),
c AS (SELECT hashtag, location, hour, count(DISTINCT name) AS n FROM u GROUP BY ALL),
b AS (SELECT c.*, sum(n) OVER (PARTITION BY hashtag, location) AS total, h FROM c, h QUALIFY n >= 3 AND n * h >= 5 * total),
r AS (SELECT *, hour - row_number() OVER (PARTITION BY hashtag, location ORDER BY hour) * INTERVAL 1 HOUR AS run FROM b)
SELECT hashtag, location, min(hour)::TIMESTAMP AS start_hour, max(hour)::TIMESTAMP AS end_hour, count(DISTINCT name) AS n_authors,
       count(*) AS n_mentions, any_value(total / h) AS usual
FROM u JOIN r USING (hashtag, location, hour) GROUP BY hashtag, location, run
"""

BLOCKLIST_CANDIDATES = "WITH " + _KEPT + """,
f AS (SELECT list_distinct(tags) AS tags, list_has_any(tags, blk.l) AS hit FROM p, blk WHERE len(tags) > 0),
a AS (SELECT count(*) AS r, count(*) FILTER (hit) AS k FROM f),
o AS (SELECT unnest(tags) AS hashtag, hit FROM f),
c AS (SELECT hashtag, count(*) AS n, count(*) FILTER (hit) AS b, any_value(k) AS k, any_value(r) AS r
      FROM o, a WHERE hashtag NOT IN (SELECT hashtag FROM blocked_tags) GROUP BY hashtag HAVING count(*) FILTER (hit) * any_value(r) > any_value(k) * count(*)),
s AS (
  SELECT *, 2 * (b * ln(b / (n * k / r)) + CASE WHEN n > b THEN (n - b) * ln((n - b) / (n * (r - k) / r)) ELSE 0 END
    + CASE WHEN k > b THEN (k - b) * ln((k - b) / ((r - n) * k / r)) ELSE 0 END
    + CASE WHEN r - n - k + b > 0 THEN (r - n - k + b) * ln((r - n - k + b) / ((r - n) * (r - k) / r)) ELSE 0 END) AS score FROM c
)
SELECT hashtag, n AS n_posts, b AS n_blocked, b / n AS share, score, rank() OVER (ORDER BY score DESC) AS rank FROM s QUALIFY rank <= 40
"""
