"""Source targets and copies against a plain computation."""

import re
from collections import Counter, defaultdict

import pytest

from hoopframe.llm import mixing


def plain_targets(sizes):
    """Shares by weight; what is above twice a source's size goes to others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in free}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        free -= full
    return target


def check_mix(found, rows):
    size = {}
    sizes, taken, largest = Counter(), Counter(), Counter()
    for doc_id, text, source in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        size[doc_id, n] = source
        sizes[source] += n
        largest[source] = max(largest[source], n)
    targets = plain_targets(sizes)
    assert len(found) == len(rows)
    for r in found:
        source = size[r.doc_id, r["size"]]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.copies <= 2
        taken[source] += r.copies * r["size"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6


def test_sources_reach_their_targets(docs, rows):
    found = mixing.mix(docs).collect()
    check_mix(found, [(r[0], r[1], r[3]) for r in rows])
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_tree_of_several_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    rows = [(i, "w " * (1 + i * 7 % 23), "big" if i % 3 else f"s{i % 5}") for i in range(400)]
    check_mix(mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect(), rows)


def test_documents_keep_their_probability(spark):
    """Over many seeds of ids, documents of all sizes are taken about as often."""
    rows = [(i, "w " * (1 if i % 2 else 9), f"s{i // 40:03}") for i in range(4000)]
    times = defaultdict(list)
    for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        if r.target < 2 * r.source_size:
            times[r["size"]].append(r.copies - r.target / r.source_size)
    assert all(abs(sum(x) / len(x)) < 0.05 for x in times.values())


def test_mixed_documents_are_repeated(docs, no_docs):
    copies = Counter()
    for r in mixing.mix(docs).collect():
        copies[r.doc_id] += r.copies
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +copies
    assert mixing.mixed_documents(no_docs).count() == 0
