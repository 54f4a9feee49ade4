"""Each corpus operator against a plain version on small tables with odd rows.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagscope.llm import chat, language_id, mixing, pieces, quality, rule_cascade, simhash, token_counts, url_filter
from tagscope.llm.exact_dedup import exact_duplicates
from tagscope.llm.text import pick_rows, row_key

SCHEMA = "doc_id long, text string, source string, row_key string, component_id int"
WORDS = "river stone Über café lamp window garden 東京 walks slowly under the old bridge, and then.".split()


def sentence(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def odd_rows():
    rnd = random.Random(3)
    long = "\n".join(sentence(rnd, 12) + "." for _ in range(900))
    base = sentence(rnd, 300)
    rows = [(1, None, "a"), (2, "", "b"), (3, " \t\n", None), (4, "Same TEXT é", "a"), (5, "same text é", "a"), (5, "same text é", "a"),
            (6, "same text É", "b"), (None, "same text é", "c"), (7, long, "a"), (8, long, "b"), (9, long + "x", "b"), (None, None, None),
            (10, base, "a"), (11, base.replace("lamp", "tree", 1), "a"), (12, "  two  spaces\n\nand 🙂 \x00 <|endoftext|> ￼", "c"),
            (13, "x" * 3000, "c"), (14, "#$% & | <>", "c"), (15, "one two", "b")]
    return [(*r, "k", 1) for r in rows + [(100 + i, sentence(rnd, 5 + 7 * i), "abc"[i % 3]) for i in range(40)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).checkpoint()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        groups[lowered(text)].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = True
        for i in ids:
            expected[i, keep, len(ids), i == keep and first, digest] += 1
            first = first and i != keep
    assert Counter(map(tuple, exact_duplicates(docs).collect())) == expected
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs):
    rnd = random.Random(8)
    base = [sentence(rnd, 400) for _ in range(6)]
    more = [(1000 + i, base[i % 6].replace(rnd.choice(WORDS), "tree", 1), "a", "k", 1) for i in range(120)]
    rows = odd_rows() + more
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {t: simhash.fingerprint((t or "").encode(), 3) for _, t, *_ in rows}
    nodes = sorted(set(prints.values()))
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                parent[find(a)] = find(b)
    smallest = defaultdict(list)
    for doc_id, text, *_ in rows:
        smallest[find(prints[text])].append(doc_id)
    smallest = {k: min((x for x in v if x is not None), default=None) for k, v in smallest.items()}
    expected = Counter((d, f"{prints[t]:016x}", smallest[find(prints[t])]) for d, t, *_ in rows)
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == expected
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    values = [5 ^ (1 << i) for i in range(40)] + [(1 << 63) - 1, 0]
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    from tagscope.operators.graph import connected_components
    groups = connected_components(prints.toDF("node"), simhash.near_links(prints, 3)).collect()
    assert len({r.component for r in groups}) == 2


def test_links_across_the_top_bit():
    for low in (1, 1 << 40, 3, 1 << 62 | 1):
        pair = np.array([5, 5 ^ low ^ 1 << 63], np.uint64).view(np.int64)
        assert len(simhash.spanning_links(pair, 3)) == 1
        assert not simhash.spanning_links(pair, low.bit_count())


def test_thresholds_cost_least():
    rnd = random.Random(2)
    costs = [[rnd.random() * 10 ** t for t in range(4)] for _ in range(3)]
    best = min(sum(c[t] if t >= 0 else 0 for c, t in zip(costs, ts))
               for ts in np.ndindex(5, 5, 5) if sum(ts) - 3 == 1 for ts in [[t - 1 for t in ts]])
    paid, chosen = simhash.allocate(costs, 1)
    assert paid == pytest.approx(best) and sum(chosen) == 1


def test_apportion_gives_seats_to_highest_quotients():
    rnd = random.Random(4)
    for _ in range(50):
        votes = [rnd.randrange(0, 1000) for _ in range(rnd.randrange(1, 9))]
        seats, held = rnd.randrange(0, 200), [0] * len(votes)
        if sum(votes):
            for _ in range(seats):
                held[max(range(len(votes)), key=lambda i: votes[i] / (2 * held[i] + 1))] += 1
        assert list(mixing.apportion(np.array(votes), seats)) == held


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes = {(d, t): len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in odd_rows()}
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((d, sizes[d, t]) for d, t, *_ in odd_rows())
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= mixing.BLOCK_WORDS for (_, target), n in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(2)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_docs", [1, 20])
def test_small_sources_and_shards_reach_their_targets(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(mixing, "SHARD_DOCS", shard_docs)
    rows = [(i, "one two three four five", "a" if i < 20 else None) for i in range(400)]
    taken, targets = Counter(), {}
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    assert targets == {100: 200, 1900: 2800}
    assert all(abs(taken[size] - target) <= mixing.BLOCK_WORDS for size, target in targets.items())


def test_targets_share_what_full_sources_leave():
    targets = mixing.capped_targets(np.array([10., 100., 1000.]), np.array([5., 2., 1.]), 1665, 2)
    assert list(targets) == [20, 200, 1445]


def test_pieces_equal_the_library_and_decode(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.PieceModel.load(path), SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(docs, model)
    got = Counter((r.doc_id, tuple(r.piece_ids), r.back) for r in
                  encoded.select("doc_id", "piece_ids", pieces.decode(F.col("piece_ids"), model).alias("back")).collect())
    assert got == Counter((d, tuple(library.encode(t or "")), t or "") for d, t, *_ in odd_rows())
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_texts_are_packed_a_few_at_a_time(docs):
    """Whole texts don't gather in batches of thousands on their way to their groups."""
    model = pieces.PieceModel.load(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    assert "ArrowEvalPython" not in pieces.encode(docs, model)._jdf.queryExecution().toString()


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter((d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for d, t, *_ in odd_rows())
    for _ in range(2):
        rows = token_counts.count_tokens(docs, path, f"{scratch}/cache").collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for _, t, *_ in odd_rows()})
    assert token_counts.count_tokens(docs.limit(0), path, f"{scratch}/other").count() == 0


def test_word_counts_equal_whole_texts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rnd = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "1", "!", "'s", "'", "\x1c", "\x85", "\xa0", "中", "<|endoftext|>", "\x00", "🙂", " the", "́"]
    monkeypatch.setattr(token_counts, "MEMO_WORDS", 500)
    counter = token_counts.TokenCounter(definition)
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(14)))
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), text


def test_suffix_automaton_phrases():
    rnd = random.Random(6)
    for _ in range(200):
        train, text = ("".join(rnd.choice("abc") for _ in range(rnd.randrange(1, 30))) for _ in range(2))
        text += rnd.choice(["", "z", "za"])
        at = n = 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in train:
                end += 1
            at, n = end, n + 1
        assert language_id.SuffixAutomaton(train).phrases(text) == n, (train, text)


def test_languages_held_out(spark, data_dir, docs):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.train(table.where(fold != 1))
    found = language_id.identify(table.where(fold == 1), model).join(table.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (14, "und")} <= odd
    assert language_id.identify(docs, language_id.LanguageModel({})).select("lang_pred").distinct().collect() == [("und",)]


def test_quality_held_out(spark, data_dir, docs):
    table, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{x}.parquet") for x in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    found = quality.score_quality(table, labels, fold != 2).where(fold == 2).join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    rows = quality.score_quality(docs, labels.limit(0), F.lit(True)).collect()
    assert len(rows) == len(odd_rows()) and all(r.score == pytest.approx(0.5) for r in rows)


def test_rule_counts(docs):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, covered, seen, again = Counter(windows), set(), set(), 0
        for i, w in enumerate(windows):
            if often[w] > 1:
                covered.update(range(i, i + 8))
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)

    rows = rule_cascade.apply_quality_rules(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((d, *counts(t or "")) for d, t, *_ in odd_rows())
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)
    assert rule_cascade.apply_quality_rules(docs.limit(0)).count() == 0


def test_chat_repair_is_cheapest_and_joins_parts(spark, monkeypatch):
    rows = [(1, 0, "user", "q"), (1, 1, "user", "more"), (1, 2, "assistant", "a"), (2, 0, "assistant", None), (3, 0, None, "?"),
            (None, 0, "user", "x"), (None, 1, "assistant", "y"), (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 1, "user", "u")]
    rows += [(5, i, ("user", "assistant")[i % 2], str(i)) for i in range(1000)]
    got = defaultdict(list)
    for r in sorted(chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect(), key=lambda r: r.part):
        got[r.conv_id].append(r)
    text = {k: "".join(r.rendered for r in v) for k, v in got.items() if k}
    assert text[1] == "<|user|>\nq\nmore\n<|assistant|>\na\n" and text[3] == "<|user|>\n?\n"
    assert text[2] == "<|user|>\n\n" and text[4] == "<|system|>\ns\n<|user|>\nu\n" and len(got[None]) == 2
    assert text[5] == "".join(f"<|{('user', 'assistant')[i % 2]}|>\n{i}\n" for i in range(1000)) and len(got[5]) > 3


def test_equal_turns_without_id_or_number_are_kept(spark):
    rows = 2 * [(None, 0, "user", "x"), (1, None, "user", "a"), (1, 0, "assistant", "b")]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert Counter((r.conv_id, r.rendered) for r in got) == {
        (None, "<|user|>\nx\n"): 2, (1, "<|user|>\na\na\n<|assistant|>\nb\n"): 1}


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("ok.net", "/en/", "allow"), ("bad.org", "/", "block")], "host string, path string, action string")
    pages = spark.createDataFrame([(1, "http://A.net/x?q"), (2, "https://sub.ok.net/en/1"), (3, "http://ok.net/de"), (4, "http://mirror.com/1"),
                                   (5, "http://www.mirror.com/1/"), (6, "http://copy.com/2"), (7, None), (8, "no scheme"), (9, "http://far.com/"),
                                   (9, "http://far.com/")], "page_id int, url string")
    links = spark.createDataFrame([("http://mirror.com/1", "http://bad.org/z"), ("http://copy.com/2", "http://bad.org/y"),
                                   ("http://copy.com/2", "http://ok.net/en/2")], "src string, dst string")
    got = Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules, links).collect())
    assert got == Counter([(1, "a.net", "/x", "net/", "block"), (2, "sub.ok.net", "/en/1", "ok.net/en/", "allow"), (3, "ok.net", "/de", "net/", "block"),
                           (4, "mirror.com", "/1", None, "block"), (5, "www.mirror.com", "/1/", None, "block"), (6, "copy.com", "/2", None, "allow"),
                           (7, "", "", None, "allow"), (8, "", "", None, "allow")] + 2 * [(9, "far.com", "/", None, "allow")])


def test_links_in_html(spark):
    html = """<link href='/b' rel="canonical"><meta http-equiv="refresh" content="0; url=https://x.org/c">"""
    pages = spark.createDataFrame([("http://a.org/1", html), ("http://a.org/2", None), (None, html)], "url string, html string")
    assert {tuple(r) for r in url_filter.page_links(pages).collect()} == {
        ("http://a.org/1", "http://a.org/b"), ("http://a.org/1", "https://x.org/c")}


def test_link_targets_are_resolved(spark):
    page = "https://a.org/x/y/1.html?q=1#top"
    targets = {"//b.org/p": "https://b.org/p", "/": "https://a.org/", "/r?u=http://c.org": "https://a.org/r?u=http://c.org",
               "page2.html": "https://a.org/x/y/page2.html", "../x": "https://a.org/x/x", "../../../z/.": "https://a.org/z/", "..": "https://a.org/x/",
               "./p?a=1&amp;b=../2": "https://a.org/x/y/p?a=1&b=../2", "?q=2": "https://a.org/x/y/1.html?q=2",
               "#end": "https://a.org/x/y/1.html?q=1#end", "HTTP://C.org": "HTTP://C.org", "mailto:me": None}
    rows = [(page, f'<link rel="canonical" href="{t}">') for t in targets] + [("http://d.org", '<link rel="canonical" href="e">')]
    got = Counter(tuple(r) for r in url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect())
    assert got == Counter([(page, t) for t in targets.values() if t] + [("http://d.org", "http://d.org/e")])


def test_picked_rows_keep_all_columns(docs):
    chosen = docs.where("doc_id in (5, 7)").select(row_key()).distinct()
    rows = pick_rows(docs, row_key(), chosen)
    assert rows.columns == docs.columns and sorted(r.doc_id for r in rows.collect()) == [5, 7]
