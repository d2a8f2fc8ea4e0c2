"""Quality grades of documents by ordinal regression on hashed text.

Ratings are ordered grades, 0 for the worst. One weight per hashed feature
gives a document a score, and ordered thresholds cut the scores into grades:
``P(grade > j) = sigmoid(score - threshold_j)``. Features are the words of a
text, its runs of punctuation, and how dense capitals, punctuation and
repetitions are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import hash_words, plain_words
from campusflow.session import ship_package

BUCKETS = 1 << 18
#: Rated documents that the model is fitted on; more are sampled down to about this number.
MAX_RATED = 20_000
#: A feature counts from this many rated documents on.
MIN_DOCS = 5
DENSITY_STEPS = 10
PUNCTUATION = re.compile(rb"[!-/:-@\[-`{-~]+")
CAPITALS = re.compile(rb"[A-Z]")


def features(text: str | None) -> np.ndarray:
    """Distinct feature buckets of a text, ascending; a text without words has only its densities."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = plain_words(data)
    marks = PUNCTUATION.findall(data)
    distinct = set(words)
    densities = {b"capitals": len(CAPITALS.findall(data)) / max(1, len(data)),
                 b"marks": len(marks) / max(1, len(words)),
                 b"distinct": len(distinct) / max(1, len(words))}
    # No word holds a space, so these names clash with no word.
    named = [b"%s %d" % (name, min(DENSITY_STEPS, int(share * DENSITY_STEPS))) for name, share in densities.items()]
    hashes = hash_words([*distinct, *(b" " + mark[:8] for mark in set(marks)), *named])
    return np.unique((hashes & np.uint64(BUCKETS - 1)).astype(np.int32))


@dataclass
class OrdinalModel:
    """Weights by bucket and ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: list[np.ndarray]) -> np.ndarray:
        """``P(grade > j)`` per row and threshold."""
        scores = np.array([self.weights[row].sum() for row in rows], np.float64)
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_grades: int = 3, steps: int = 400, rate: float = 0.1,
                penalty: float = 3e-4) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows at once; a penalty on absolute weights clears rare words.

    Grades run from 0 to ``n_grades - 1``. Thresholds stay ordered, as each is
    the one before plus a positive gap. Without rows, nothing speaks against
    the highest grade, and every text gets it.
    """
    levels = n_grades - 1
    if not rows:
        return OrdinalModel(np.zeros(BUCKETS), np.linspace(-60, -50, levels))
    sizes = np.array([len(row) for row in rows], np.int64)
    flat = np.concatenate(rows)
    common = np.bincount(flat, minlength=BUCKETS) >= MIN_DOCS
    first = np.r_[0, np.cumsum(sizes)[:-1]]
    # parameters: the weights, the lowest threshold, the logs of the gaps
    values = np.zeros(BUCKETS + levels)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[BUCKETS + 1:])
        thresholds = values[BUCKETS] + np.r_[0, np.cumsum(gaps)]
        scores = np.add.reduceat(values[flat], first)
        above = np.c_[np.ones(len(rows)), _sigmoid(scores[:, None] - thresholds), np.zeros(len(rows))]
        upper, lower = above[np.arange(len(rows)), grades], above[np.arange(len(rows)), grades + 1]
        # d log(upper - lower) / d score, and the share of it that each threshold gets
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = up - down
        at = np.zeros(levels + 2)
        np.add.at(at, grades, -up)
        np.add.at(at, grades + 1, down)
        at = at[1:-1]
        gradient = np.r_[np.bincount(flat, np.repeat(slope, sizes), BUCKETS) * common,
                         at.sum(), np.cumsum(at[::-1])[::-1][1:] * gaps] / len(rows)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        pace = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        values += pace * mean / (1 - 0.9 ** step)
        weights = values[:BUCKETS]
        weights -= np.clip(weights, -penalty * pace[:BUCKETS], penalty * pace[:BUCKETS])
    gaps = np.exp(values[BUCKETS + 1:])
    return OrdinalModel(values[:BUCKETS], values[BUCKETS] + np.r_[0, np.cumsum(gaps)])


def fit_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, max_rated: int = MAX_RATED,
                id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Fit on ``ratings (doc_id, grade)`` of documents in ``docs``.

    At most about ``max_rated`` ratings are used, chosen by a hash of the id,
    so what reaches the driver is bounded. Ratings without a grade or a
    document, or with one out of range, are left out. Without any rating, all
    documents get the highest grade.
    """
    ship_package(docs.sparkSession)
    rated = ratings.select(F.col("doc_id").cast("long").alias("_id"), F.col("grade").cast("int").alias("grade"))
    rated = rated.where(f"_id is not null and grade between 0 and {n_grades - 1}").dropDuplicates(["_id"])
    share = max_rated / max(1, rated.count())
    sample = rated.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("text"))
    found = (texts.join(F.broadcast(sample), "_id").select("_id", "grade", "text")
             .mapInArrow(_rated_features, "id long, grade int, features binary").toArrow().sort_by("id"))
    rows = [np.frombuffer(row.as_buffer(), np.int32) for row in found["features"]]
    return fit_ordinal(rows, found["grade"].to_numpy().astype(np.int64), n_grades)


def _rated_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())],
                                         ["id", "grade", "features"])


def grade_documents(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``p_top``, the probability of the highest grade.

    All rows come back, with their columns; columns of those two names are
    replaced. A null text is graded as an empty one.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("expected_grade", "p_top")
    sent = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = OrdinalModel(*sent.value)
        for batch in batches:
            above = local.above([features(text.as_py()) for text in batch.column(place)])
            above = above.reshape(len(batch), len(local.thresholds))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                [*batch.schema.names, "expected_grade", "p_top"])

    schema = docs.select("*", F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("p_top")).schema
    return docs.mapInArrow(run, schema)
