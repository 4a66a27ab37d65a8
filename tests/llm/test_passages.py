"""Shared passages, filter interactions and aligned tokenizations, each against
a plain computation over texts made up for the tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from hoopframe.llm import alignment, filter_audit, passages
from hoopframe.llm.encoding import tokenizer_file

WHITE = " \t\n\x0b\x0c\r"


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def copied(spark):
    """Texts that share passages of many lengths, some within one text."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = [rng.choices(vocabulary, k=k) for k in (12, 13, 14, 20, 60)] + [["so"] * 30]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 90))
        for passage in rng.sample(shared, rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        rows.append((i * 7 % 150, " ".join(words), "s"))
    rows += [(200, rows[3][1], "s"), (None, rows[3][1], "s"), (None, rows[4][1], None), (201, None, "s"), (202, " \n", "s"),
             (203, rows[5][1], "s"), (203, rows[5][1], "s"), (203, rows[6][1] + " x", "s")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, keys string").repartition(4)


def kept_words(rows, window=13):
    order = lambda row: float("inf") if row[0] is None else row[0]
    first = {}
    for row in rows:
        words = words_of(row[1])
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, float("inf")), order(row))
    out = []
    for row in rows:
        words = words_of(row[1])
        gone = {i + k for i in range(len(words) - window + 1) for k in range(window)
                if first[tuple(words[i:i + window])] < order(row)}
        out.append((row[0], len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("common", [2000, 3])
def test_words_that_earlier_documents_have_go(copied, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    rows, docs = copied
    got = [tuple(r) for r in passages.without_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(kept_words(rows), key=str)
    assert sum(n for _, _, n, _ in got) > 1000


def test_odd_texts_keep_their_unique_words(docs, no_docs, rows):
    got = [tuple(r) for r in passages.without_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(kept_words(rows), key=str)
    assert passages.without_repeats(no_docs).collect() == []


def test_index_counts_all_patterns():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(1, 5, 300), 0)
    index = passages.FmIndex(text, 4)
    for pattern in rng.integers(1, 5, (50, 4)):
        low, high = np.array([0]), np.array([len(text)])
        for number in pattern[::-1]:
            low, high = index.extend(np.array([number]), low, high)
        places = [i for i in range(len(text) - 3) if (text[i:i + 4] == pattern).all()]
        assert sorted(index.order[low[0]:high[0]]) == places


def fails(text):
    words = [w for w in "".join(" " if c in WHITE else c for c in text).split(" ") if w]
    return {name for name, bad in {
        "A": len(words) < 50, "B": 100 * len({*words}) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text)}.items() if bad}


def test_interactions_of_filters(spark, docs, rows, no_docs):
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 600, 2)]
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good, bad = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    want = defaultdict(lambda: [0] * 7)
    for doc_id, text, _, source, *_ in rows:
        failed = fails(text or "")
        if (text or "") in first and (doc_id is None or first[text or ""] < doc_id):
            failed |= {"E"}
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order, 1):
                before = failed & {*order[:step - 1]}
                removed = own in failed and not before
                row = want[source or "", order, step]
                for i, x in enumerate((not before and own not in failed, removed, own in failed and bool(before), failed == {own},
                                       removed and doc_id in good, removed and doc_id in bad)):
                    row[i] += x
    share = Counter()
    for (part, order, step), row in want.items():
        share[part, order[step - 1]] += row[1]
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failed_filters(docs), known).collect()
    assert len(got) == len(want)
    for r in got:
        row = want[r.part, r.filter_order, r.step]
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == row[:6]
        assert r.shapley == share[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_filters(filter_audit.failed_filters(no_docs), known).collect() == []


def test_sketch_never_clears_a_repeat(spark):
    hashes = spark.range(40000).selectExpr("xxhash64(id % 30000) AS text_hash").repartition(5)
    for texts in (40000, 10):  # the second filter is far too small
        twice = filter_audit.raised(hashes, texts)
        marked = spark.range(30000).selectExpr("id", "xxhash64(id) AS h")
        marked = marked.select("id", filter_audit.may_repeat(spark, twice, marked.h).alias("r")).collect()
        assert all(r.r for r in marked if r.id < 10000)
        assert texts < 40000 or sum(r.r for r in marked) < 11000


def plain_alignment(a, b, text):
    """Groups and links by comparing every pair of ends."""
    if not text:
        return "", []
    a_ids, b_ids = a._a.encode(" " + text, add_special_tokens=False).ids, a._b.encode(text)
    ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((a.a_bytes, a_ids), (a.b_bytes, b_ids))]
    if any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in ((a.a_bytes, a_ids), (a.b_bytes, b_ids))):
        return "", []
    links = [(x, y) for x, e in zip(a_ids, ends[0]) for y, f in zip(b_ids, ends[1]) if e == f] if len(a_ids) < 3000 else None
    groups, i, j = [], 0, 0
    for end in [e for e in ends[0] if e in {*ends[1]}]:
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, a_ids[i:x])) + "|" + ",".join(map(str, b_ids[j:y])))
        i, j = x, y
    return ";".join(groups), links


def test_alignment_of_tokens(spark, docs, rows, no_docs):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligner = alignment.Aligner(*files)
    texts = [r[1] for r in rows] + ["it's  two", "tab\there", "<s> <0x41> <|endoftext|>", "trailing ", "a▁b", "ﬁ ½ é", "x\n\ny z"]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    aligned = alignment.align_tokens(made, *files).cache()
    want = {i: plain_alignment(aligner, None, t) for i, t in enumerate(texts)}
    for r in aligned.collect():
        groups, links = want[r.doc_id]
        assert r.groups == groups, texts[r.doc_id]
        if links is not None:
            codes = np.frombuffer(r.links, aligner.code).tolist()
            assert codes == [x * len(aligner.b_bytes) + y for x, y in links]
    all_links = {r.doc_id: np.frombuffer(r.links, aligner.code).tolist() for r in aligned.collect()}
    count = Counter(c for links in all_links.values() for c in links)
    most = defaultdict(int)
    for c, n in count.items():
        most[c % len(aligner.b_bytes)] = max(most[c % len(aligner.b_bytes)], n)
    for r in alignment.score_links(aligned, *files).collect():
        links = all_links[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(links), sum(count[c] == most[c % len(aligner.b_bytes)] for c in links), sum(count[c] for c in links))
    assert alignment.score_links(alignment.align_tokens(no_docs, *files), *files).collect() == []
    digest = alignment.align_tokens(made, *files, digest=True).filter("doc_id = 0").first().groups
    assert digest == sha256(want[0][0].encode()).hexdigest()
