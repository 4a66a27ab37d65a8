"""Alignment of two tokenizations of the same text.

The ends of all tokens, in bytes, are the keys of one dictionary for each
tokenizer. The keys that both have cut the two lists of ids into groups. In each
group the last tokens end together and are linked. How often two ids are linked
in the whole corpus tells which id of one vocabulary stands for which of the
other.

Neither tokenizer joins a character and the single space after it, so texts are
aligned word by word, and a word's alignment is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.encoding import WordEncoder, single_spaced, tokenizer_file, unprintable_letters
from hoopframe.session import reliable_checkpoint

#: Words remembered at most, and bytes of text whose words are looked up
#: together.
MAX_WORDS = 400_000
SLICE = 1 << 20


class Aligned(NamedTuple):
    """Numbers of tokens, the groups as text, and the links as codes."""
    n_a: int
    n_b: int
    groups: str
    links: bytes


_NOTHING = Aligned(0, 0, "", b"")


class Aligner:
    """Aligns a byte-level BPE file of the tokenizers library (A) with a
    sentencepiece model that puts a space before each text (B)."""

    def __init__(self, a_path: str, b_path: str, max_words: int = MAX_WORDS):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self._a.encode_special_tokens = True  # their strings in a text are plain text
        # Its own memory is small, as words are remembered here.
        self._a_words = WordEncoder(a_path, max_words=1 << 12, plain=True)
        letters = {chr(c): b for b, c in unprintable_letters().items()}
        self.a_bytes = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            self.a_bytes[i] = bytes(letters.get(c, ord(c) & 0xFF) for c in token)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self._lengths = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        self._numbers = [str(i) for i in range(max(map(len, self._lengths)))]
        self._by_words = not any("▁" in p.lstrip("▁") for p in pieces)
        self.code = np.dtype("<u4" if len(self.a_bytes) * len(pieces) <= 1 << 32 else "<u8")
        self._words: dict[str, Aligned | None] = {}
        self._max_words = max_words

    def _align(self, texts: list[str], a_ids: np.ndarray, b_ids: np.ndarray) -> list[Aligned] | None:
        """The alignment of each text, from the ids of all of them, each after
        a space; None if the tokens' bytes aren't those of the texts."""
        whole = "".join([f" {t}" for t in texts]).encode()
        a_list, b_list = a_ids.tolist(), b_ids.tolist()
        if b"".join([self.a_bytes[i] for i in a_list]) != whole or b"".join([self.b_bytes[i] for i in b_list]) != whole:
            return None
        a_lengths, b_lengths = self._lengths
        a_at = dict(zip(np.cumsum(a_lengths[a_ids]).tolist(), count(1)))
        b_at = dict(zip(np.cumsum(b_lengths[b_ids]).tolist(), count(1)))
        common = sorted(a_at.keys() & b_at.keys())
        a_cuts, b_cuts = [0, *map(a_at.__getitem__, common)], [0, *map(b_at.__getitem__, common)]
        a_texts, b_texts = [self._numbers[i] for i in a_list], [self._numbers[i] for i in b_list]
        groups = [
            f"{a_texts[i] if j - i == 1 else ','.join(a_texts[i:j])}|{b_texts[k] if m - k == 1 else ','.join(b_texts[k:m])}"
            for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
        a_ends, b_ends = np.array(a_cuts), np.array(b_cuts)
        links = (a_ids[a_ends[1:] - 1].astype(np.int64) * len(b_lengths) + b_ids[b_ends[1:] - 1]).astype(self.code).tobytes()
        # A text's end is one of the common ends.
        at = np.searchsorted(common, np.cumsum([len(t.encode()) + 1 for t in texts])) + 1
        n_a, n_b = (np.diff(ends[at], prepend=0).tolist() for ends in (a_ends, b_ends))
        size, last = self.code.itemsize, at.tolist()
        return [Aligned(a, b, ";".join(groups[i:j]), links[i * size:j * size])
                for a, b, i, j in zip(n_a, n_b, [0, *last], last)]

    def _align_words(self, words: list[str]) -> list[Aligned | None]:
        a, b = np.frombuffer(self._a_words.words(words), "<u4"), self._b.encode(words, num_threads=1)
        found = self._align(words, a, np.fromiter(chain.from_iterable(b), np.int64))
        if found is None:  # some word is to blame
            return [None] if len(words) == 1 else self._align_words(words[:len(words) // 2]) + self._align_words(words[len(words) // 2:])
        return found

    def _align_text(self, text: str) -> Aligned | None:
        a, b = self._a.encode(" " + text, add_special_tokens=False).ids, self._b.encode(text)
        found = self._align([text], np.array(a, np.int64), np.array(b, np.int64))
        return found[0] if found else None

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """The alignment of each text. Null and empty texts, and those that
        the tokenizers don't give back byte by byte, have no tokens."""
        split = [t.split(" ") if t and self._by_words and t[-1] != " " and single_spaced(" " + t) else None for t in texts]
        new = list({w for words in split if words for w in words if w not in self._words})
        if len(self._words) + len(new) > self._max_words:
            self._words.clear()
            new = list({w for words in split if words for w in words})
        if new:
            self._words.update(zip(new, self._align_words(new)))
        out = []
        for text, words in zip(texts, split):
            found = list(map(self._words.__getitem__, words)) if words else [None]
            if None not in found:
                n_a, n_b, groups, links = zip(*found)
                out.append(Aligned(sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
            else:
                out.append(self._align_text(text) or _NOTHING if text else _NOTHING)
        return out


def align_tokens(docs: DataFrame, a_path: str, b_path: str, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of
    every row.

    ``groups`` lists the ids of A and B in each group, as in
    ``a1,a2|b1;a3|b2``; with ``digest`` it is the SHA-256 of that. ``links`` has
    a code for each link: A's id times the size of B's vocabulary, plus B's id.
    Other columns are ignored."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1).tolist(), len(ends)]
            for lo, hi in zip(cuts, cuts[1:]):
                found = aligner.align(batch["text"][lo:hi].to_pylist())
                groups = [sha256(x.groups.encode()).hexdigest() if digest and x.groups else x.groups for x in found]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][lo:hi], pa.array([x.n_a for x in found], pa.int64()), pa.array([x.n_b for x in found], pa.int64()),
                    pa.array([len(x.links) // aligner.code.itemsize for x in found], pa.int64()), pa.array(groups, pa.string()),
                    pa.array([x.links for x in found], pa.binary())], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def link_counts(aligned: DataFrame, code: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all links in the corpus, ascending, and how often each occurs.

    Of two tokens that end together, the shorter is the end of the longer. So
    there are no more kinds of links than bytes in both vocabularies, however
    large the corpus is, and they can be gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.frombuffer(b"".join(batch["links"].to_pylist()), code)
            kinds, times = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds.astype(np.int64)), pa.array(times, pa.int64())], ["link", "n"])

    total = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    table = total.toArrow().sort_by("link")
    return table["link"].to_numpy().astype(code), table["n"].to_numpy()


def score_links(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``aligned`` (from ``align_tokens``, written) with ``n_links``, ``n_best``
    and ``count_sum`` in place of the links: how many there are, how many are
    the commonest of their B id, and how often their ids are linked in all."""
    aligner = Aligner(a_path, b_path)
    code, size = aligner.code, len(aligner.b_bytes)
    kinds, times = link_counts(aligned, code)
    most = np.zeros(size, np.int64)
    np.maximum.at(most, (kinds % size).astype(np.int64), times)
    shared = aligned.sparkSession.sparkContext.broadcast((kinds, times, times == most[(kinds % size).astype(np.int64)]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, times, best = shared.value
        for batch in batches:
            rows = []
            for links in batch["links"]:
                at = np.searchsorted(kinds, np.frombuffer(links.as_buffer(), code))
                rows.append((len(at), int(best[at].sum()), int(times[at].sum())))
            scores = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, scores.T)], [*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "groups", "links").mapInArrow(
        score, "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aligned = reliable_checkpoint(align_tokens(docs, *files, digest=True), "aligned")
    return score_links(aligned, *files).withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
