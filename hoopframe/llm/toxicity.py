"""Toxicity scores from subword-bag embeddings.

Every word gives its character n-grams, borders included, as hashed ids. The
vectors of the ids in a passage are averaged and go to a linear softmax; both
are trained together. A misspelling or a new compound shares most n-grams with
words seen in training, and so their vectors.

A document is cut into overlapping passages, so that a few words in a long
text are not averaged away, and has the score of its worst passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.sampling import class_quotas, drawn
from hoopframe.session import reliable_checkpoint

GRAMS = (3, 4, 5, 6)
TABLE_BITS = 20
DIMENSIONS = 8
#: N-grams that fewer labelled documents have keep a vector of zeros.
LEAST_DOCS = 3
#: Bytes of half a passage; each passage overlaps the next by half.
HALF = 96
#: A model is fitted on about this many labelled documents at most, shared among
#: the labels and drawn by a hash of their ids. If the texts of a label have more
#: than SAMPLE_CHARS characters together, the shortest of them are taken.
SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 12_000_000
#: Bytes of text whose n-grams are held at once.
SLICE = 1 << 20

_MULTIPLIER = np.uint32(0x01000193)


def _letter_codes() -> np.ndarray:
    """Codes of bytes: ASCII letters in lower case and bytes of other
    characters as they are, everything else 0."""
    codes = np.zeros(256, np.uint8)
    codes[0x61:0x7B] = codes[0x41:0x5B] = np.arange(0x61, 0x7B)
    codes[0x80:] = np.arange(0x80, 0x100)
    return codes


_CODES = _letter_codes()


def gram_ids(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length the table ids at every byte and which are valid:
    grams inside a word or with its borders, not across words."""
    codes = _CODES[np.frombuffer(data, np.uint8)]
    codes = np.concatenate([[0], codes, np.zeros(max(GRAMS), np.uint8)]).astype(np.uint32)
    n, letter = len(data), codes != 0
    value, inside = np.zeros(n, np.uint32), np.ones(n, bool)
    for k in range(max(GRAMS)):
        value = value * _MULTIPLIER + codes[k:k + n] + np.uint32(1)
        if k > 1:
            inside = inside & letter[k - 1:k - 1 + n]
        if k + 1 in GRAMS:
            mixed = (value ^ value >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            yield mixed >> np.uint32(32 - TABLE_BITS), inside


def _passages(n: int) -> np.ndarray:
    return np.arange(0, max(n, 1), HALF)


class ToxicityModel:
    """Embeddings of n-gram ids and a softmax over two classes."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
        self.weights = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def margins(self) -> np.ndarray:
        """What each id adds to the margin of class 1 over class 0."""
        return np.einsum("ij,j->i", self.vectors, self.weights[:, 1] - self.weights[:, 0])

    def passage_margins(self, data: bytes, margins: np.ndarray) -> np.ndarray:
        """The margin of every passage of a text."""
        at = _passages(len(data))
        total, count = np.zeros(len(at)), np.zeros(len(at))
        for lo in range(0, len(data), SLICE - SLICE % HALF):
            piece = data[lo:lo + SLICE - SLICE % HALF + max(GRAMS)]
            own = min(len(piece), SLICE - SLICE % HALF)
            starts = np.arange(0, own, HALF)
            first = lo // HALF
            for ids, valid in gram_ids(piece):
                total[first:first + len(starts)] += np.add.reduceat((margins[ids] * valid)[:own], starts)
                count[first:first + len(starts)] += np.add.reduceat(valid[:own], starts, dtype=np.int64)
        if len(at) > 1:
            total, count = total[1:] + total[:-1], count[1:] + count[:-1]
        return total / np.maximum(count, 1) + (self.bias[1] - self.bias[0])

    def score(self, text: str, margins: np.ndarray) -> float:
        worst = self.passage_margins(text.encode(), margins).max()
        return float(1 / (1 + np.exp(-np.clip(worst, -30, 30))))

    def fit(self, texts: list[str], labels: list[int], epochs: int = 2, rate: float = 0.02, seed: int = 7) -> None:
        """Trains vectors and softmax together, with cross-entropy steps.

        Vectors start from how much oftener toxic documents have an n-gram
        than others do. A document then teaches by the passage that looks
        worst now, which is what decides its score. Every fourth document is
        left out of this and sets the scale of the softmax at the end, so
        that words learnt by heart don't make scores too sure."""
        rng = np.random.default_rng(seed)
        data, toxic = [t.encode() for t in texts], np.array(labels, bool)
        order = rng.permutation(len(data))
        kept, taught = order[::4], np.delete(order, np.s_[::4])
        if len({*toxic[kept]}) < 2 or len({*toxic[taught]}) < 2:
            kept = taught = order
        in_docs = np.zeros((2, len(self.vectors)), np.int32)
        for i in taught:
            ids = np.concatenate([ids[valid] for ids, valid in gram_ids(data[i])])
            in_docs[int(toxic[i]), np.unique(ids)] += 1
        total, (clean_docs, toxic_docs) = in_docs.sum(0), np.bincount(toxic[taught], minlength=2)
        usual = total * toxic_docs / max(len(taught), 1)
        odds = np.log((in_docs[1] + 0.5) / (toxic_docs + 1)) - np.log((in_docs[0] + 0.5) / (clean_docs + 1))
        lean = np.maximum((in_docs[1] - usual) / np.sqrt(usual + 1), 0) * np.maximum(odds, 0)
        self.vectors[:, 0] = lean
        self.weights[0] = -0.5, 0.5
        self.vectors[total < LEAST_DOCS] = 0

        weight = np.where(toxic, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3))
        self._set_scale([data[i] for i in taught], toxic[taught], weight[taught])
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(taught), max(1, len(taught) // 32)):
                margins, steps = self.margins(), []
                for i in batch:
                    k = int(self.passage_margins(data[i], margins).argmax())
                    piece = data[i][max(0, k * HALF - 1):(k + 2) * HALF + max(GRAMS)]
                    ids = np.concatenate([g[v] for g, v in gram_ids(piece)])
                    count, ids = max(len(ids), 1), ids[total[ids] >= LEAST_DOCS]
                    mean = self.vectors[ids].sum(0) / count
                    logits = mean @ self.weights + self.bias
                    p = np.exp(logits - logits.max())
                    slope = (p / p.sum() - np.array([1 - toxic[i], toxic[i]])).astype(np.float32) * weight[i]
                    steps.append((ids, self.weights @ slope, np.outer(mean, slope), slope))
                for ids, slope, _, _ in steps:
                    kinds, times = np.unique(ids, return_counts=True)
                    self.vectors[kinds] -= rate * times[:, None] * slope
                self.weights -= rate * sum(x[2] for x in steps) / len(steps)
                self.bias -= rate * sum(x[3] for x in steps) / len(steps)
        self._set_scale([data[i] for i in kept], toxic[kept], weight[kept])

    def _set_scale(self, data: list[bytes], toxic: np.ndarray, weight: np.ndarray) -> None:
        """Fits the softmax's scale and bias to whole documents by Newton steps."""
        margins = self.margins()
        worst = np.array([self.passage_margins(t, margins).max() for t in data]) - (self.bias[1] - self.bias[0])
        center, spread = worst.mean(), worst.std() + 1e-6
        x, at = np.stack([(worst - center) / spread, np.ones(len(worst))], 1), np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            at -= np.linalg.solve(bend, x.T @ (weight * (p - toxic)) + 1e-2 * at)
        scale = max(at[0] / spread, 1e-3)
        self.weights *= scale
        self.bias[:] = np.array([-0.5, 0.5]) * (at[1] - at[0] * center / spread)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from, from ``labels`` (``doc_id``, ``toxic``).

    Only labels of documents in ``docs`` count. A document with several labels
    is toxic if one says so; null ids, labels and texts teach nothing. Both
    labels are in the sample wherever documents have them."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    present = reliable_checkpoint(
        docs.filter("text IS NOT NULL").select("doc_id", F.length("text").alias("_size")).join(known, "doc_id"), "labelled")
    counts = dict(present.groupBy("_toxic").count().collect())
    if not counts:
        return [], []
    # At most about `rows` ids, so they can be gathered and sent to every task.
    drawn_ids = present.filter(drawn(F.xxhash64("doc_id"), F.col("_toxic"), counts, class_quotas(counts, rows)))
    chosen, used = [], Counter()
    for row in sorted(drawn_ids.collect(), key=lambda r: (r["_size"], r["doc_id"])):
        if not used[row["_toxic"]] or used[row["_toxic"]] + row["_size"] <= SAMPLE_CHARS:
            used[row["_toxic"]] += max(row["_size"], 1)
            chosen.append((row["doc_id"], row["_toxic"], row["_size"]))
    wanted = docs.sparkSession.createDataFrame(chosen, present.select("doc_id", "_toxic", "_size").schema).distinct()
    found = docs.select("doc_id", "text", F.length("text").alias("_size")).join(F.broadcast(wanted), ["doc_id", "_size"])
    table = found.select("doc_id", "text", "_toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table["text"].to_pylist(), table["_toxic"].to_pylist()


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from labelled documents; None without documents or if the labels
    don't show both classes. Labels that belong to other documents are an
    error, because without a model nothing would be found toxic."""
    texts, toxic = labelled_sample(docs, labels)
    if len({*toxic}) < 2:
        if labels.filter("toxic IS NOT NULL").select("toxic").distinct().count() > 1 and not docs.isEmpty():
            raise ValueError("labels show both classes, but the labelled documents don't")
        return None
    model = ToxicityModel()
    model.fit(texts, toxic)
    return model


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """The score of a text from 0 to 1; a null text is empty. Without a model
    every score is 0."""
    if model is None:
        return F.lit(0.0)
    # Only the margins are needed, not the vectors they come from.
    margins, bias = model.margins(), model.bias
    small = ToxicityModel.__new__(ToxicityModel)
    small.bias = bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([small.score(t.as_py() or "", margins) for t in texts], pa.float64())

    return score(text)


def taught(doc_id: str = "doc_id") -> Column:
    """Which rows may teach; every fifth id, by its checksum, is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model from ``labels`` scores below 0.5,
    columns unchanged."""
    model = fit_toxicity(docs, labels.filter(taught()))
    return docs.filter(toxicity_score(model, F.col("text")) < 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with a model from the labels that
    aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(taught()))
    scored = docs.select("doc_id", (~F.coalesce(taught(), F.lit(True))).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
