"""A text quality classifier on learned subword vectors.

A document is the average of the vectors of its words and of its runs of three and four bytes,
all hashed into one table; a softmax layer turns the average into a probability.  One more
vector stands for a word that repeats the word before it.  Vectors and layer are learned together by
stochastic gradient descent on at most ``SAMPLE_ROWS`` labelled documents, picked by a hash of
their ids.  For scoring, each vector is reduced to what it adds to the log-odds, so whole texts
are scored where they are stored with one number per table row.

Results in special cases: a text without bytes gets the score that the layer gives without
evidence; null labels are no labels; rows that repeat an id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, release_memory

SAMPLE_ROWS = 4000
TABLE_BITS = 17
DIMENSIONS = 16
STEPS = 12_000  # at least; fewer documents are seen more often
RATE = 0.1
_P = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)
_SHIFT = np.uint32(32 - TABLE_BITS)
_REPEATED = 0


class Model(NamedTuple):
    """What each table row adds to the log-odds of a good text, before averaging, and the constant."""

    gains: np.ndarray
    constant: float


def features(text: str) -> np.ndarray:
    """Table rows of a text's words and runs of bytes, repeats included."""
    if not text:
        return np.empty(0, np.uint32)
    a = np.frombuffer(f" {text}  ".encode(), np.uint8).astype(np.uint32)
    three = a[:-3] * _P[0] + a[1:-2] * _P[1] + a[2:-1] * _P[2]
    four = three * _P[3] + a[3:] * _P[1]
    space = a[:-3] <= 32
    starts = np.nonzero(space[:-1] & ~space[1:])[0]
    if not len(starts):
        return np.concatenate([three * _P[3], four * _P[2]]) >> _SHIFT
    words = np.add.reduceat((three ^ (three >> np.uint32(15))) * _P[1], starts, dtype=np.uint32)
    repeats = np.full(np.count_nonzero(words[1:] == words[:-1]), _REPEATED, np.uint32)
    return np.concatenate([np.concatenate([three * _P[3], four * _P[2], words * _P[0]]) >> _SHIFT, repeats])


def train(texts: list[str], labels: list[int], steps: int = STEPS, rate: float = RATE) -> Model:
    """Gradient descent over the documents one by one, in a new order each time, until ``steps`` are taken."""
    rng = np.random.default_rng(7)
    table = rng.uniform(-1, 1, (2**TABLE_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, constant = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    docs = []
    for text in texts:
        rows, counts = np.unique(features(text), return_counts=True)
        docs.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    epochs = -(-steps // max(1, len(docs)))
    for epoch in range(epochs):
        now = np.float32(rate * (1 - epoch / epochs))
        for at in rng.permutation(len(docs)):
            rows, share = docs[at]
            vectors = table[rows]
            average = share @ vectors
            odds = average @ layer + constant
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[at]] -= 1
            # A row moves by its share of the document, scaled so that the average moves by the rate.
            move = layer @ error
            table[rows] = vectors - np.outer(share, now / max(float(share @ share), 1e-6) * move)
            layer -= now * np.outer(average, error)
            constant -= now * error
    return Model(table @ (layer[:, 1] - layer[:, 0]), float(constant[1] - constant[0]))


def score(model: Model, text: str) -> float:
    rows = features(text)
    odds = model.constant + (float(model.gains[rows].mean(dtype=np.float64)) if len(rows) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(odds, -700, 700))))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).sort_by("id").to_pydict() if (batches := list(batches)) else {"text": [], "label": []}
    model = train(rows["text"], rows["label"])
    del rows
    release_memory()
    yield pa.RecordBatch.from_arrays([pa.array([model.gains.astype(np.float32).tobytes()], pa.binary()), pa.array([model.constant])], ["gains", "constant"])


def fit(docs: DataFrame, labels: DataFrame, train_on: Column, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from labelled documents.  ``train_on`` says which rows of ``labels`` may be used."""
    usable = labels.where(train_on & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    sample = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = on_workers(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    row = texts.join(F.broadcast(sample), "id").repartition(1).mapInArrow(_train, "gains binary, constant double").first()
    return Model(np.frombuffer(row["gains"], np.float32), row["constant"]) if row else Model(np.zeros(2**TABLE_BITS, np.float32), 0.0)


def scores(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts):
        return texts.map(lambda t: score(held.value, t or ""))

    return on_workers(docs).withColumn(score_col, judge(F.coalesce(F.col(text_col), F.lit(""))))
