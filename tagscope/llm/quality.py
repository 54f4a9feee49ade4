"""Document quality by regularised quadratic discriminant analysis.

Each class, good and poor, is a normal distribution over transformed document
statistics. Its covariance is shrunk towards its own diagonal, so it can be inverted
however few labelled rows a class has. A document's score compares the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import checkpoint_root

_BYTES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".", "comma": b",", "mark": b"!?",
          "symbol": b"#*$%&<>|~^=+_@\\{}[]", "quote": b"\"'`", "slash": b"/:;-", "line": b"\n"}
_SETS = np.zeros((256, len(_BYTES)))
for _i, _set in enumerate(_BYTES.values()):
    _SETS[list(_set), _i] = 1
#: Statistics of a document, in the order of ``statistics``.
N_STATISTICS = len(_BYTES) + 6
#: Score from which a document counts as good.
THRESHOLD = 0.7


def statistics(text: bytes) -> np.ndarray:
    """Transformed statistics of a text: logarithms of its length and of smoothed shares.

    Shares of characters by kind, the mean word length, how many words and lines repeat
    earlier ones, and the entropy of the bytes. The empty text gives finite values.
    """
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n, n_words, n_lines = len(text), len(words), len(lines)
    p = counts[counts > 0] / max(n, 1)
    return np.concatenate([
        np.log((counts @ _SETS + 0.5) / (n_words + 5)),
        [np.log(n_words + 5), np.log((n + 5) / (n_words + 1)), np.log((len(set(words)) + 5) / (n_words + 5)),
         np.log((n_lines - len(set(lines)) + 0.2) / (n_lines + 1)), np.log((n_lines + 1) / (n_words + 5)), -(p * np.log(p)).sum()],
    ])


# Not in Arrow: its batches of thousands of whole texts take hundreds of megabytes of each executor.
@F.udf(ArrayType(DoubleType()), useArrow=False)
def _statistics(text: bytes | None) -> list[float]:
    return statistics(bytes(text or b"")).tolist()


def document_statistics(text_col: str) -> Column:
    """Column of ``statistics``; null counts as the empty text. A few texts at a time are in memory."""
    return _statistics(F.col(text_col).cast("binary"))


@dataclass
class Discriminant:
    """Class means, inverted Cholesky factors of the shrunk covariances, and log priors with half log determinants."""

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        log_density = [offset - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1)
                       for mean, whiten, offset in zip(self.means, self.whitening, self.offsets)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
    """Fit from each class's row count, sums and sums of products.

    The covariance of a class is drawn to that of all rows by ``d`` pseudo-rows and then
    to its diagonal by ``shrinkage``. A class without rows takes the statistics of all.
    """
    d = sums.shape[1]
    n = counts.sum()
    centre = sums.sum(axis=0) / max(n, 1)
    pooled = products.sum(axis=0) / max(n, 1) - np.outer(centre, centre) + 1e-6 * np.eye(d)
    means, whitening, offsets = [], [], []
    for k in range(2):
        mean = sums[k] / counts[k] if counts[k] else centre
        scatter = products[k] - counts[k] * np.outer(mean, mean)
        cov = (scatter + d * pooled) / (counts[k] + d)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        whitening.append(np.linalg.inv(factor))
        offsets.append(np.log((counts[k] + 1) / (n + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whitening), np.array(offsets))


def train(labelled: DataFrame) -> Discriminant:
    """Fit on all rows of ``labelled(features, label)``; labels other than 0 and 1 are left out.

    Each task adds up its rows; one row of sums for each task and class reaches the driver.
    """
    def partial(batches):
        size = N_STATISTICS + 1
        total = np.zeros((2, size, size))
        for batch in batches:
            batch = batch.filter(batch.column("features").is_valid())
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            x = np.hstack([np.ones((len(x), 1)), x])
            y = batch.column("label").to_numpy(zero_copy_only=False)
            for k in range(2):
                total[k] += x[y == k].T @ x[y == k]
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "total": total.ravel()})

    # Features without a value are left out by the tasks: as a condition here, they would be computed twice.
    rows = labelled.where("label in (0, 1)").select("features", F.col("label").cast("int").alias("label"))
    total = np.zeros(2 * (N_STATISTICS + 1) ** 2)
    for row in rows.mapInArrow(partial, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        total[row["at"]] = row["total"]
    total = total.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1)
    return discriminant(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def fit(rows: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", label_col: str = "quality") -> Discriminant:
    """Learn from ``rows(doc_id, features)`` and the labels of documents that meet ``learn_from``; repeated labels count once."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where(learn_from).distinct()
    return train(rows.join(known, "doc_id"))


def quality_score(model: Discriminant, features: Column) -> Column:
    """Score of documents from 0 to 1 by their ``document_statistics``."""
    # Of the same kind as the statistics, so that both are computed in one pass over the texts.
    @F.udf(DoubleType(), useArrow=False)
    def score(row: list[float]) -> float:
        return float(model.scores(np.array([row]))[0])

    return score(features)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text as the labelled documents suggest.

    ``learn_from`` is a condition on ``doc_id``: labels of other documents aren't used. Null
    and empty texts have statistics, and so a score, like any other. Repeated rows score
    alike, and without any label all scores are a half. Returns ``doc_id, score,
    predicted``, where ``predicted`` is 1 from ``threshold`` on.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), document_statistics(text_col).alias("features")).checkpoint()
    model = fit(rows, labels, learn_from, id_col, label_col)
    return rows.select("doc_id", quality_score(model, F.col("features")).alias("score")).select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``threshold`` or more; the texts stay where they are.

    Null and empty texts are judged like any other, and repeated rows stay or go together.
    An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), document_statistics(text_col).alias("features")).where(learn_from)
    # Written first, so that a task needs one Python worker at a time; workers keep their memory for later steps.
    model = fit(rows.checkpoint(), labels, learn_from, id_col, label_col)
    return docs.where(quality_score(model, document_statistics(text_col)) >= threshold)
