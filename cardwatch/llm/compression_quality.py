"""A quality classifier made of two compressors.

Text is cheap to compress with a dictionary of similar text.  One Zstandard dictionary
is built from texts labelled good, one from texts labelled bad.  A text's score comes
from how much longer the second makes it than the first, relative to both, and from
how far it can be compressed at all (text that repeats itself shrinks to little with
either), through a logistic curve fitted to other labelled texts.

A short text says little, so its measures count for less: the score starts at the share
of good labels and moves away from it as the text gets longer.  The curve is fitted to
short pieces of the labelled texts too.

Texts are compressed whole, in pieces, as a dictionary only helps the first stretch of
its input.  The model is fitted on a bounded sample: at most SAMPLE labelled rows of
each label, chosen by hash.

Cases: a null or empty text scores the share of good labels.  If a label has too few texts
to build a dictionary, every text does.  An input column named ``score`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from cardwatch.sources.tables import bound_batches, read_table

SAMPLE = 2000
PIECE = 256
DICTIONARY = 1 << 16
LEVEL = 3
PREDICT_FROM = 0.7
# A text of so many bytes moves the score half as far as a very long one.
HALF_WEIGHT = 100
PIECE_LENGTHS = (5, 10, 20, 40, 80, 160)


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    weights: np.ndarray
    start: float  # the log odds of a text that says nothing

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.weights + self.start, -500, 500)))


def measures(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Of each text's compressed lengths: (bad - good) / (bad + good), good / full length, and 1.

    All three are scaled by how much the text's length says, from 0 (nothing) to 1.
    """
    coders = []
    for data in (good, bad):
        table = zstandard.ZstdCompressionDict(data)
        table.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=table, write_content_size=False, write_dict_id=False))
    out = np.zeros((len(texts), 3))
    for k, text in enumerate(texts):
        data = (text or "").encode()
        if data:
            a, b = (sum(len(coder.compress(data[at:at + PIECE])) for at in range(0, len(data), PIECE)) for coder in coders)
            out[k] = np.array([(b - a) / (b + a), a / len(data), 1]) * len(data) / (len(data) + HALF_WEIGHT)
    return out


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on docs (doc_id, text) with labels (doc_id, quality), at most ``sample`` of each quality 0 and 1.

    The sample is drawn from the labels, so only its own texts are moved.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    drawn = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    rows = (docs.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").where(F.length("text") > 0)
            .select("quality", "text").collect())
    texts = {q: sorted(r["text"] for r in rows if r["quality"] == q) for q in (0, 1)}
    share = (counts.get(1, 0) + 1) / (counts.get(0, 0) + counts.get(1, 0) + 2)
    start = float(np.log(share / (1 - share)))
    try:
        # Every other text builds the dictionary, the rest fit the curve.
        bad, good = (_dictionary(texts[q][::2]) for q in (0, 1))
    except zstandard.ZstdError:
        return Model(b"", b"", np.zeros(3), start)
    x = [measures(texts[q][1::2] + _short_pieces(texts[q][1::2]), good, bad) for q in (0, 1)]
    if not min(map(len, x)):
        return Model(b"", b"", np.zeros(3), start)
    return Model(good, bad, _logistic(np.concatenate(x), np.repeat([0.0, 1.0], list(map(len, x))), share, start), start)


def _short_pieces(texts: list[str]) -> list[str]:
    """One piece of each text, from different places and of different lengths."""
    pieces = []
    for k, text in enumerate(texts):
        length = PIECE_LENGTHS[k % len(PIECE_LENGTHS)]
        at = k * 7919 % max(1, len(text) - length)
        pieces.append(text[at:at + length])
    return pieces


def _dictionary(texts: list[str]) -> bytes:
    """Trained on pieces from all over the texts, as many from each."""
    pieces = []
    for data in (t.encode() for t in texts):
        starts = range(0, len(data), PIECE)
        pieces += [data[k:k + PIECE] for k in starts[::max(1, len(starts) // 4)]]
    return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()


def _logistic(x: np.ndarray, y: np.ndarray, share: float, start: float) -> np.ndarray:
    """Weights by Newton's method, with ``share`` of the weight on label 1 and a fixed intercept."""
    spread = np.maximum(x.std(axis=0), 1e-9)
    rows = x / spread
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    at = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at + start, -30, 30)))
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(at))
        at = at + np.linalg.solve(bend, rows.T @ (weight * (y - p)) - 0.01 * at)
    return at / spread


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for texts like the good ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bound_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        x = measures(texts.to_pylist(), m.good, m.bad) if m.good else np.zeros((len(texts), 3))
        return pa.array(m.scores(x))

    return docs.withColumn("score", score("text"))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is never trained on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit(docs, labels)
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
