"""Document fingerprints by one-permutation MinHash, in Spark functions only.

Each word shingle is hashed once. The hash's top bits choose a bin, and a bin keeps its
smallest hash. Empty bins borrow the value of a full one (optimal densification), and the
low-order bits of all bins are packed into one short binary value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a shingle.
SHINGLE = 5
#: Bins of a fingerprint, and the low-order bits that each keeps: one hexadecimal digit.
BIN_BITS, KEPT_BITS = 8, 4
BINS = 1 << BIN_BITS
#: Bins that an empty bin tries, one after another, before it takes the full bin of smallest hash.
PROBES = 16
_SPACES = " \t\n\x0b\x0c\r"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingles(text: Column) -> Column:
    """Hashes of all shingles of the lower-cased text; a text of fewer words is one shingle."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACES)), r"[\x20\x09-\x0D]+")
    spans = lambda w, pairs: F.transform(F.slice(pairs, 1, F.size(w) - SHINGLE + 1),
                                         lambda pair, i: F.xxhash64(pair, F.get(pairs, i + 2), F.get(w, i + SHINGLE - 1)))
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda x, y: F.xxhash64(x, y))
    return _with(words, lambda w: F.when(F.size(w) < SHINGLE, F.array(F.xxhash64(F.array_join(w, " "))))
                 .otherwise(_with(pairs(w), lambda p: spans(w, p))))


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin, in order of the bins; null where a bin is empty."""
    # The greatest number of each bin stands for its being empty, so that every bin has a first number.
    low = F.lit((1 << 64 - BIN_BITS) - 1)
    none = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                       lambda b: F.shiftleft(b.cast("long"), 64 - BIN_BITS) + low)
    # The comparison with the number before is null for the first of all.
    firsts = lambda x: F.concat(F.slice(x, 1, 1), F.filter(
        x, lambda h, i: F.shiftright(h.bitwiseXOR(F.get(x, i - 1)), 64 - BIN_BITS) != 0))
    return F.transform(_with(F.sort_array(F.concat(hashes, none)), firsts), lambda h: F.nullif(h, h.bitwiseOR(low)))


def _densified(values: Column) -> Column:
    """Fill each empty bin from the first full one in a sequence of bins that only its own number fixes."""
    def borrowed(i: Column, full: Column) -> Column:
        tries = [F.get(values, F.xxhash64(i, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for t in range(PROBES)]
        # Few bins are full if all tries fail. Their order: a hash, with the bin's number as its last bits.
        order = F.transform(full, lambda b: F.xxhash64(i, b).bitwiseAND(F.lit(-BINS)) + b)
        last = F.get(values, F.array_min(order).bitwiseAND(F.lit(BINS - 1)).cast("int"))
        # Mixed with the bin's number: the low-order bits of two bins agree by chance independently.
        return F.xxhash64(F.coalesce(*tries, last), i)

    full = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.get(values, b).isNotNull())
    return _with(full, lambda full: F.when(F.size(full) == BINS, values).otherwise(
        F.transform(values, lambda v, i: F.coalesce(v, borrowed(i, full)))))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text: the packed low-order bits of all bins, as binary.

    Only the words count, not their spacing or case. Texts without words, null
    included, share one fingerprint.
    """
    digit = lambda v: F.hex(v.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))
    bins = _with(_smallest(_shingles(text)), _densified)
    return F.unhex(F.array_join(F.transform(bins, digit), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard) of two fingerprints' texts, 0 to 1.

    Bins of unlike texts agree by chance once in ``2**KEPT_BITS``; the estimate corrects for that.
    """
    same = F.size(F.filter(F.zip_with(F.split(F.hex(a), ""), F.split(F.hex(b), ""), lambda x, y: x == y), lambda x: x)) / F.lit(BINS)
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest((same - chance) / (1 - chance), F.lit(0.0))


def fingerprint_documents(docs: DataFrame, text_col: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add each document's fingerprint as the column ``to``; all other columns stay.

    Null counts as the empty text; repeated rows get equal fingerprints; an empty table gives
    an empty result.
    """
    return docs.withColumn(to, fingerprint(F.col(text_col)))
