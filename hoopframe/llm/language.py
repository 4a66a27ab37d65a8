"""Language identification by a convolutional network over bytes.

The network reads windows of a fixed number of bytes. Filters of several
widths give each position a response, the largest of each filter in the window
goes on, and a softmax gives the languages' probabilities. A text is cut into
windows, all of which count; its languages have their mean probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.sampling import DRAWS, class_quotas, drawn, within_quotas

WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOW = 128
#: A model is fitted on this many rows at most, shared among the languages and
#: drawn by a hash of their ids, and on up to SAMPLE_WINDOWS windows of each.
SAMPLE_ROWS = 4_000
SAMPLE_WINDOWS = 6
#: Windows that go through the network at once.
BATCH = 128

UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The bytes of a text in rows of ``WINDOW``, the last one filled with 0."""
    data = text.encode()
    rows = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    rows.reshape(-1)[:len(data)] = np.frombuffer(data, np.uint8)
    return rows


class ByteNetwork:
    """Convolution, max pooling and softmax, trained by backpropagation."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        #: For each place in a filter, byte and filter: what the byte adds.
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 5, rate: float = 0.01, seed: int = 5) -> None:
        """Adam steps on the cross-entropy, with every language as heavy."""
        rng = np.random.default_rng(seed)
        weight = len(labels) / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1) / len(self.languages)
        values = [*self.filters, self.weights, self.bias]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        at, places = np.arange(FILTERS), WINDOW - max(WIDTHS) + 1
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // BATCH)):
                x, y = rows[batch], labels[batch]
                pooled, best = [], []
                for kernel in self.filters:
                    response = sum(kernel[k][x[:, k:k + places]] for k in range(len(kernel)))
                    best.append(response.argmax(1))
                    pooled.append(response.max(1))
                features = np.concatenate(pooled, 1)
                active = np.maximum(features, 0)
                logits = active @ self.weights + self.bias
                p = np.exp(logits - logits.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                p[np.arange(len(y)), y] -= 1
                slope = p * (weight[y] / len(y))[:, None].astype(np.float32)
                back = (slope @ self.weights.T) * (features > 0)
                slopes = []
                for i, kernel in enumerate(self.filters):
                    change, own = np.zeros_like(kernel), back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(len(kernel)):
                        np.add.at(change[k], (x[np.arange(len(x))[:, None], best[i] + k], at), own)
                    slopes.append(change)
                slopes += [active.T @ slope, slope.sum(0)]
                step += 1
                for v, g, m, s in zip(values, slopes, first, second):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to the first and to the next two bytes,
        by the two bytes: fewer look-ups than one for each byte."""
        def pairs(one: np.ndarray, other: np.ndarray) -> np.ndarray:
            return (one[:, None] + other[None]).reshape(1 << 16, FILTERS)

        none = np.zeros((256, FILTERS), np.float32)
        padded = [[*kernel, none, none][:4] for kernel in self.filters]
        return (np.concatenate([pairs(k[0], k[1]) for k in padded], 1),
                np.concatenate([pairs(k[2], k[3]) for k in padded], 1))

    def probabilities(self, rows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The languages' probabilities in each window."""
        places, out = WINDOW - max(WIDTHS) + 1, []
        for lo in range(0, len(rows), BATCH):
            x = rows[lo:lo + BATCH].astype(np.int32)
            pair = x[:, :-1] << 8 | x[:, 1:]
            response = tables[0][pair[:, :places]]
            response += tables[1][pair[:, 2:2 + places]]
            logits = np.maximum(response.max(1), 0) @ self.weights + self.bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            out.append(p / p.sum(1, keepdims=True))
        return np.concatenate(out)


def fit_languages(docs: DataFrame) -> ByteNetwork | None:
    """A network from the rows of ``docs`` with ``text`` and ``lang``; None if
    there are no such rows."""
    known = docs.filter("text <> '' AND lang IS NOT NULL").select("text", "lang", F.xxhash64("doc_id").alias("_draw"))
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return None
    quotas = class_quotas(counts, SAMPLE_ROWS)
    start = F.pmod("_draw", F.greatest(F.length("text") - SAMPLE_WINDOWS * WINDOW, F.lit(0)) + 1).cast("int") + 1
    table = known.filter(drawn(F.col("_draw"), F.col("lang"), counts, quotas)).select(
        F.substring("text", start, F.lit(SAMPLE_WINDOWS * WINDOW)).alias("text"), "lang",
        F.pmod("_draw", F.lit(DRAWS)).alias("_draw")).toArrow()
    table = within_quotas(table.sort_by([("_draw", "ascending"), ("text", "ascending")]), "lang", quotas).sort_by(
        [("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(table["lang"].to_pylist()))
    parts = [windows(t)[:SAMPLE_WINDOWS] for t in table["text"].to_pylist()]
    labels = np.repeat([languages.index(x) for x in table["lang"].to_pylist()], [len(p) for p in parts])
    network = ByteNetwork(languages)
    network.fit(np.concatenate(parts), labels)
    return network


def detect_language(network: ByteNetwork | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the mean probability over all of a
    text. Texts that are null or have no letter are ``und`` with score 0, and
    so are all without a network."""
    result = "struct<lang: string, score: double>"
    if network is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = network.tables()
        for batch in batches:
            found = []
            for value in batch:
                text = value.as_py() or ""
                if not any(map(str.isalpha, text)):
                    found.append({"lang": UNKNOWN, "score": 0.0})
                    continue
                mean = network.probabilities(windows(text), tables).mean(0)
                found.append({"lang": network.languages[int(mean.argmax())], "score": float(min(mean.max(), 1.0))})
            yield pa.array(found, kind)

    return F.arrow_udf(detect, result)(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. A third of the ids, by their
    checksum, is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), detect_language(network, F.col("text")).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")
