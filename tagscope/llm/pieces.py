"""SentencePiece encoding and decoding on a relational lattice.

Texts are cut where no piece can reach across, into short units; each distinct unit of the
corpus is encoded once. Its substrings are joined with the piece table, and
the matches form a lattice that is folded, for all units of a bucket at once, into the path
that the model takes: for byte-pair models, the best-ranked merge first. The few units over
``SHORT`` characters build and fold the same lattice inside a task, in linear memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from ..session import checkpoint_root

SPACE = "▁"
#: Latin letters, spelt out so that every regular expression engine agrees on them.
_LETTER = "A-Za-z\u00c0-\u024f"
#: Text that documents encoded together hold, about: their distinct units fit in a task's memory.
GROUP_BYTES = 6_000_000
#: Documents whose piece ids leave a task at once.
BATCH_DOCS = 500
#: Units up to this length keep their boundaries as the bits of one number.
SHORT = 60
# Bits of a place in a short unit.
_BITS = 20
#: Pattern of units for models with pieces that reach across words.
WHOLE = r"(?s).+"
_SPACED = re.compile(r" ( *[^ ]+| *$)")


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a byte-pair model: ``ranked`` by merge order, single characters, bytes, and all by id."""

    ranked: list[str]
    ids: dict[str, int]
    byte_ids: list[int]
    pieces: list[str]
    is_control: list[bool]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        model = SentencePieceProcessor(model_file=path)
        size = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in size]
        is_byte = [model.is_byte(i) for i in size]
        is_control = [model.is_control(i) or model.is_unknown(i) for i in size]
        normal = [i for i in size if not (is_byte[i] or is_control[i] or model.is_unused(i))]
        if not all(model.get_score(i).is_integer() for i in normal):
            raise ValueError(f"{path} isn't a byte-pair model: its scores are no merge order")
        ranked = sorted((i for i in normal if len(pieces[i]) > 1), key=lambda i: (-model.get_score(i), i))
        return cls([pieces[i] for i in ranked], {pieces[i]: i for i in normal}, [i for i in size if is_byte[i]],
                   pieces, is_control)

    def unit_pattern(self) -> str:
        """Pattern of the shortest units that no piece reaches across."""
        def letter(c: str) -> bool:
            return re.match(f"[{_LETTER}]", c) is not None

        inner = [(a, b) for p in self.ranked for a, b in zip(p, p[1:])]
        if any(b == SPACE and a != SPACE for a, b in inner):
            return WHOLE
        if any(a != SPACE and letter(a) != letter(b) for a, b in inner):
            return rf"(?s){SPACE}*[^{SPACE}]+|{SPACE}+"
        return rf"(?s){SPACE}*(?:[{_LETTER}]+|[^{_LETTER}{SPACE}]+)|{SPACE}+"


def short_paths(edges: pa.Table) -> Iterator[tuple[str, bytes]]:
    """Each ``unit`` of a lattice and a byte for each of its characters, 1 where a piece ends, for units up to ``SHORT`` characters.

    An edge merges two neighbours if both of its ends and exactly one place between them are
    boundaries at its turn. All units take their turns together, each its best-ranked edge first.
    """
    units = pa.concat_arrays(edges.column("unit").chunks).dictionary_encode()
    of, edge = units.indices.to_numpy(), edges.column("edge").to_numpy()
    order = np.lexsort((edge, of))
    of, edge = of[order], edge[order]
    turn = np.arange(len(of)) - np.searchsorted(of, of)
    start, end = edge >> _BITS & (1 << _BITS) - 1, edge & (1 << _BITS) - 1
    bounds = (2 << pc.utf8_length(units.dictionary).to_numpy().astype(np.int64)) - 1
    for now in np.split(np.argsort(turn, kind="stable"), np.bincount(turn).cumsum()[:-1]):
        unit, a, b = of[now], start[now], end[now]
        held = bounds[unit]
        inner = held & ((1 << b) - (2 << a))
        merges = (held >> a & held >> b & 1 == 1) & (inner != 0) & (inner & inner - 1 == 0)
        bounds[unit] = held ^ np.where(merges, inner, 0)
    ends = np.unpackbits((bounds >> 1).astype("<i8").view(np.uint8), bitorder="little").tobytes()
    for i, name in enumerate(units.dictionary.to_pylist()):
        yield name, ends[64 * i:64 * i + len(name)]


def long_path(unit: str, ranks: dict[str, int]) -> list[int]:
    """The same path for a unit of any length; each edge takes the same time."""
    longest, size = max(map(len, ranks), default=1), len(unit)
    edges = [(ranks[unit[a:b]], a, b) for a in range(size) for b in range(a + 2, min(a + longest, size) + 1) if unit[a:b] in ranks]
    after = list(range(1, size + 1)) + [size]  # the next boundary, 0 inside a piece
    for _, start, end in sorted(edges):
        middle = after[start]
        if middle and middle < end and after[middle] == end:
            after[start], after[middle] = end, 0
    return [i for i in range(size) if after[i]] + [size]


def unit_edges(units: DataFrame, model: PieceModel) -> DataFrame:
    """Lattice of each ``unit`` with its bucket ``home``: a row for every substring that is a piece.

    ``edge`` holds rank, start and end in one number. Units without a merge or over ``SHORT``
    characters are left out. The piece table has the size of a vocabulary, so it is broadcast,
    and units stay in their buckets.
    """
    spark = units.sparkSession
    ranks = pa.table({"rank": pa.array(range(len(model.ranked)), pa.int64()), "piece": pa.array(model.ranked, pa.string())})
    table = F.broadcast(spark.createDataFrame(ranks))
    longest = max(map(len, model.ranked), default=1)
    spans = (units.where(F.length("unit").between(2, SHORT))
             .select("*", F.explode(F.sequence(F.lit(0), F.length("unit") - 2)).alias("start"))
             .select("*", F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), F.length("unit") - F.col("start")))).alias("n"))
             .withColumn("piece", F.col("unit").substr(F.col("start") + 1, F.col("n"))))
    edge = F.col("rank") * (1 << 2 * _BITS) + F.col("start").cast("long") * (1 << _BITS) + F.col("start") + F.col("n")
    return spans.join(table, "piece").select("home", "unit", edge.alias("edge"))


# Not in Arrow: its batches of thousands of whole texts take hundreds of megabytes of each executor.
@F.udf(BinaryType(), useArrow=False)
def _compressed(text: bytes) -> bytes:
    return pa.compress(bytes(text), codec="zstd", asbytes=True)


def _texts(rows: pa.Table):
    """Texts of rows with a compressed ``body`` of ``size`` bytes; marks in them count as spaces."""
    for size, body in zip(rows.column("size").to_pylist(), rows.column("body")):
        text = pa.decompress(body.as_buffer(), size, codec="zstd", asbytes=True).decode() if size else ""
        yield text.replace(SPACE, " ")


class _Cutter:
    """Cuts texts into words, and words into units; words repeat, so only distinct ones are searched for units."""

    def __init__(self, model: PieceModel):
        self.pattern = re.compile(model.unit_pattern())
        self.whole = self.pattern.pattern == WHOLE

    def words(self, text: str) -> list[str]:
        """Words without the space before each; further spaces stay with the word that they precede."""
        if self.whole or not text:
            return [text] if text else []
        words = text.split(" ")
        return _SPACED.findall(" " + text) if "" in words else words

    def units(self, word: str) -> list[str]:
        if word.isascii() and word.isalpha():  # a single unit under every pattern
            return [SPACE + word]
        return self.pattern.findall(SPACE + word.replace(" ", SPACE))


def _packs(units: Iterable[str], buckets: int) -> dict[int, list[str]]:
    """Distinct units by bucket, always in the same order."""
    packs = defaultdict(list)
    for unit in sorted(set(units)):
        packs[crc32(unit.encode()) % buckets].append(unit)
    return packs


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text, as the model's own library gives them without begin and end marks.

    Characters that are no piece become their UTF-8 bytes. Null and empty texts have no
    pieces; repeated rows come back as often as they occur; an empty table gives an empty
    result. Texts move once, compressed, into groups of about ``GROUP_BYTES`` by a hash of id
    and text. Each group sends its distinct units to buckets, where equal units of all
    groups meet and are encoded once. It gets back a bit for each character, which says
    where pieces end; the units themselves it still has in its texts.
    Returns ``doc_id, piece_ids``.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    rows = docs.select(F.pmod(F.xxhash64(F.col(id_col), text), F.lit(groups)).cast("int").alias("part"), F.col(id_col).alias("doc_id"),
                       F.octet_length(text).alias("size"), _compressed(text.cast("binary")).alias("body")).repartition("part")
    # A fixed number of partitions: packs are small, but their lattices aren't, so they mustn't be put together.
    tasks = max(groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Spark doesn't prune a map, so both uses of the packs share a single shuffle.
    packs = rows.groupBy("part").applyInArrow(_splitter(model, groups), "bucket int, pack map<int, string>").repartition(tasks, "bucket")
    units = packs.select(F.col("bucket").alias("home"), F.explode(F.split(F.element_at(F.map_values("pack"), 1), " ")).alias("unit")).distinct()
    encoded = (packs.groupBy("bucket").cogroup(unit_edges(units, model).groupBy("home"))
               .applyInArrow(_unit_encoder(model), "of int, bucket int, ends binary"))
    return (rows.groupBy("part").cogroup(encoded.groupBy("of"))
            .applyInArrow(_assembler(model, groups), StructType([
                StructField("doc_id", docs.schema[id_col].dataType), StructField("piece_ids", ArrayType(IntegerType()))])))


def _splitter(model: PieceModel, buckets: int):
    """Distinct units of a group of texts, by bucket; marked text has no spaces, so they separate units."""
    cutter = _Cutter(model)

    def split(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words = set()
        for text in _texts(rows):
            words.update(cutter.words(text))
        packs = _packs(chain.from_iterable(map(cutter.units, words)), buckets)
        found = [[(part[0].as_py(), " ".join(pack))] for pack in packs.values()]
        return pa.table({"bucket": pa.array(packs, pa.int32()), "pack": pa.array(found, pa.map_(pa.int32(), pa.string()))})
    return split


class _Ends(dict):
    """For each unit a byte for each of its characters, 1 where a piece ends.

    Units over ``SHORT`` characters are cut when they are met; others that aren't known have no
    merge and are made of characters.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.ranked, self.ranks = model.ranked, None

    def __missing__(self, unit: str) -> bytes:
        ends = np.ones(len(unit), np.uint8)
        if len(unit) > SHORT:
            self.ranks = self.ranks or {piece: rank for rank, piece in enumerate(self.ranked)}
            ends[:] = 0
            ends[np.array(long_path(unit, self.ranks)[1:]) - 1] = 1
        self[unit] = found = ends.tobytes()
        return found


def _unit_encoder(model: PieceModel):
    def encode_units(packs: pa.Table, edges: pa.Table) -> pa.Table:
        """Send each group the ends of its units' pieces, a bit for each character, in the order of its pack."""
        known = _Ends(model)
        known.update(short_paths(edges) if len(edges) else ())
        of, ends = [], []
        for pack in packs.column("pack"):
            for part, names in pack.as_py():
                of.append(part)
                ends.append(np.packbits(np.frombuffer(b"".join(map(known.__getitem__, names.split(" "))), np.uint8)).tobytes())
        return pa.table({"of": pa.array(of, pa.int32()), "bucket": packs.column("bucket"), "ends": pa.array(ends, pa.binary())})
    return encode_units


class _Pieces(dict):
    """Ids of pieces, as the bytes of 32-bit numbers; characters that are no piece are made of bytes."""

    def __init__(self, model: PieceModel):
        super().__init__({piece: np.int32(i).tobytes() for piece, i in model.ids.items()})
        self.bytes = [np.int32(i).tobytes() for i in model.byte_ids]

    def __missing__(self, text: str) -> bytes:
        self[text] = found = b"".join([self.bytes[b] for b in text.encode()])
        return found


def _unit_ids(packs: dict[int, list[str]], encoded: pa.Table, pieces: _Pieces) -> dict[str, bytes]:
    """Piece ids of all units of a group of texts, from the ends of their pieces."""
    found = {}
    # A bucket at a time, so that only one has its places and pieces in lists.
    for bucket, bits in zip(encoded.column("bucket").to_pylist(), encoded.column("ends")):
        units = packs.pop(bucket)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        places = np.flatnonzero(np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=sizes.sum())) + 1
        last = np.searchsorted(places, np.cumsum(sizes), "right").tolist()
        text, places = "".join(units), places.tolist()
        ids = [pieces[text[a:b]] for a, b in zip([0, *places], places)]
        found.update((unit, b"".join(ids[a:b])) for unit, a, b in zip(units, [0, *last], last))
    return found


def _assembler(model: PieceModel, buckets: int):
    cutter = _Cutter(model)

    def assemble(rows: pa.Table, encoded: pa.Table) -> pa.Table:
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__  # words are numbered as they are met
        texts = [np.fromiter(map(numbers.__getitem__, cutter.words(text)), np.int32) for text in _texts(rows)]
        cut = list(map(cutter.units, numbers))
        units = _unit_ids(_packs(chain.from_iterable(cut), buckets), encoded, _Pieces(model))
        words = [b"".join([units[unit] for unit in found]) for found in cut]
        done = []
        for at in range(0, len(rows), BATCH_DOCS):
            ids = [b"".join(map(words.__getitem__, text.tolist())) for text in texts[at:at + BATCH_DOCS]]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            done.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))))
        return pa.table({"doc_id": rows.column("doc_id"), "piece_ids": pa.chunked_array(done, pa.list_(pa.int32()))})
    return assemble


def decode(ids: Column, model: PieceModel) -> Column:
    """Text of a column of piece ids: pieces joined, bytes as UTF-8, marks as spaces, the first one dropped.

    Bytes that aren't UTF-8 become U+FFFD; control pieces and null have no text.
    """
    names = ["" if control else piece.replace(SPACE, " ").encode().hex() for piece, control in zip(model.pieces, model.is_control)]
    for value, i in enumerate(model.byte_ids):
        names[i] = f"{value:02x}"
    # Hexadecimal names let bytes of one character that are pieces of their own meet again.
    table = F.split(F.lit(" ".join(names)), " ")
    joined = F.unhex(F.array_join(F.transform(F.coalesce(ids, F.array().cast("array<int>")), lambda i: F.get(table, i)), ""))
    text = F.make_valid_utf8(joined.cast("string"))
    return F.regexp_replace(text, "^ ", "")
