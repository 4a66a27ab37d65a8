"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a line. Its leaves end where the last few characters say so,
so that neither an edit in it nor a new line before it moves other borders. Up
to its first wide border a paragraph also has narrow ones, so that an edit
leaves some of a short text alike. A section is a group of paragraphs that
ends at a blank line or at a paragraph whose digest says so. Each node hashes
its children. Equal roots mean equal texts; where roots differ, only differing
branches need a look to locate the edits.

A fingerprint is the root followed by a short code of every leaf, so that the
likeness of two texts can be told from their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe.session import new_output_dir

#: One in how many places may be a border, and how many characters before it
#: must have no such place.
WIDE, NARROW = (28, 16), (5, 3)
#: Characters that decide about a border after them.
GRAM = 3
ROOT_DIGITS = 32
CODE_DIGITS = 6


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=ROOT_DIGITS // 2).digest()


def _borders(text: str) -> list[int]:
    """Where the leaves of a text end."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == ord("\n")) + 1
    starts = np.concatenate([[0], ends])
    mixed = np.zeros(max(len(codes) - GRAM, 0), np.uint32)
    for k in range(GRAM):
        mixed = (mixed + codes[k:k + len(mixed)]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)

    def chosen(one_in: int, apart: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(mixed < np.uint32((1 << 32) // one_in)) + GRAM
        line = np.searchsorted(ends, at, "right")
        inside = at - starts[line] >= GRAM
        at, line = at[inside], line[inside]
        first = np.ones(len(at), bool)
        first[1:] = (line[1:] > line[:-1]) | (at[1:] - at[:-1] > apart)
        first &= codes[at] != ord("\n")  # a line's end goes with its last leaf
        return at[first], line[first]

    wide, wide_lines = chosen(*WIDE)
    narrow, narrow_lines = chosen(*NARROW)
    until = np.full(len(starts), len(codes))
    until[wide_lines[::-1]] = wide[::-1]  # the first of each line is written last
    narrow = narrow[narrow < until[narrow_lines]]
    return sorted({*wide.tolist(), *narrow.tolist(), *ends.tolist(), len(codes)})


def _leaves(text: str) -> tuple[list[str], list[bytes]]:
    ends = _borders(text) if text else []
    runs = [text[a:b] for a, b in zip([0, *ends], ends)]
    return runs, [_digest(x.encode()) for x in runs]


def _sections(runs: list[str], digests: list[bytes]) -> list[tuple[bytes, list[tuple[bytes, int, int]]]]:
    """Digest and paragraphs of each section; a paragraph is its digest and
    the range of its leaves."""
    sections, paragraphs, start = [], [], 0
    for i, run in enumerate(runs):
        if run[-1] == "\n" or i + 1 == len(runs):
            node = _digest(b"".join(digests[start:i + 1]))
            paragraphs.append((node, start, i + 1))
            if run == "\n" or node[0] < 32 or i + 1 == len(runs):
                sections.append((_digest(b"".join(p[0] for p in paragraphs)), paragraphs))
                paragraphs = []
            start = i + 1
    return sections


def fingerprint(text: str) -> str:
    """The root's digest and the leaves' codes in hexadecimal digits."""
    runs, digests = _leaves(text)
    root = _digest(b"".join(s[0] for s in _sections(runs, digests)))
    return root.hex() + "".join([d[:CODE_DIGITS // 2].hex() for d in digests])


def likeness(one: str, other: str) -> float:
    """From 0 to 1: the share of distinct leaves that two fingerprints have in
    common, 1 for equal roots."""
    if one[:ROOT_DIGITS] == other[:ROOT_DIGITS]:
        return 1.0
    a, b = ({x[i:i + CODE_DIGITS] for i in range(ROOT_DIGITS, len(x), CODE_DIGITS)} for x in (one, other))
    return 2 * len(a & b) / (len(a) + len(b))


def changed_spans(old: str, new: str) -> list[tuple[int, int]]:
    """Character ranges of ``new`` that ``old`` doesn't have, found by going
    down only where digests differ."""
    old_runs, old_digests = _leaves(old)
    runs, digests = _leaves(new)
    known_sections = dict(_sections(old_runs, old_digests))
    known_paragraphs = {p[0] for ps in known_sections.values() for p in ps}
    known_leaves, spans, at = set(old_digests), [], 0
    for section, paragraphs in _sections(runs, digests):
        for node, lo, hi in paragraphs:
            for i in range(lo, hi):
                end = at + len(runs[i])
                if section not in known_sections and node not in known_paragraphs and digests[i] not in known_leaves:
                    if spans and spans[-1][1] == at:
                        spans[-1] = (spans[-1][0], end)
                    else:
                        spans.append((at, end))
                at = end
    return spans


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
_EDGES = [pa.field("part", pa.int32()), pa.field("first_text", pa.string()), pa.field("last_text", pa.string())]


def _compare(doc_id: int | None, text: str, own: str, after: str, next_print: str) -> dict:
    """Holds a text against its edited form, whose last third comes from the
    start of the text after it, and against that text."""
    n = len(text) // 3
    edited = text[:len(text) - n] + after[:n]
    changed = fingerprint(edited)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": sha256(edited.encode()).hexdigest(), "fingerprint": own,
        "edited_fingerprint": changed, "near_edited": likeness(own, changed), "near_next": likeness(own, next_print)}


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, with likenesses.

    Texts follow each other by descending ``doc_id`` (null ids last, equal
    ones by a hash of their texts), and the first follows the last. The edited
    form has its last third replaced by the start of the next text, or all of
    a shorter one. Null texts are empty. Other columns are ignored.

    Texts are sorted in ranges and every task compares its own. The last text
    of a range waits for the first of the next one: these two per range are
    matched afterwards."""
    spark = docs.sparkSession

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting, rows = None, None, []
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                own = fingerprint(text)
                if waiting:
                    rows.append(_compare(*waiting, text, own))
                else:
                    first = text
                waiting = (doc_id, text, own)
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*_FIELDS, *_EDGES]))
                    rows = []
        if waiting:
            rows.append({"doc_id": waiting[0], "part": TaskContext.get().partitionId(), "first_text": first,
                         "last_text": waiting[1]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*_FIELDS, *_EDGES]))

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare(r["doc_id"], r["last_text"], fingerprint(r["last_text"]), r["next_text"],
                             fingerprint(r["next_text"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=_FIELDS)

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    path, schema = new_output_dir(spark, "fingerprints"), f"{RESULT}, part int, first_text string, last_text string"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema)
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.schema(schema).parquet(path)
    edges = stored.filter("last_text IS NOT NULL")
    # The range after each, by number alone; the first follows the last.
    numbers = Window.orderBy("part")
    follows = edges.select("part").select(
        "part", F.coalesce(F.lead("part").over(numbers), F.min("part").over(Window.partitionBy())).alias("next_part"))
    heads = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    matched = edges.select("part", "doc_id", "last_text").join(follows, "part").join(heads, "next_part")
    return stored.filter("last_text IS NULL").drop("part", "first_text", "last_text").union(
        matched.select("doc_id", "last_text", "next_text").mapInArrow(compare_edges, RESULT))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return compare_neighbours(spark.read.parquet(f"{tables_dir}/documents.parquet"))
