"""Exact and near-copies against plain loops over all pairs."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hoopframe.llm import digest_index, near_copies
from hoopframe.llm.components import connected
from hoopframe.session import new_output_dir


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_exact_copies_and_a_second_batch(spark, docs, rows):
    table = "digests_of_a_test"
    digest_index.open_index(spark, table, new_output_dir(spark, "index"), buckets=4)
    found = digest_index.deduplicate(docs, table, "a", buckets=4).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[digest(row[1])].append(row[0])
    assert len(found) == len(rows)
    for r in found:
        ids = groups[bytes(r.digest).hex()]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)

    more = spark.createDataFrame([(-5, "twice"), (-4, "not seen yet"), (-3, "not  seen yet")], "doc_id long, text string")
    for _ in range(2):  # a batch that is run again gives the same result
        second = {r.doc_id: (r.keep_id, r.kept) for r in digest_index.deduplicate(more, table, "b", buckets=4).collect()}
        assert second == {-5: (502, False), -4: (-4, True), -3: (-4, False)}
    assert spark.table(table).count() == len(groups) + 1


def test_one_row_of_each_text_stays_with_its_columns(docs, no_docs, rows):
    kept = digest_index.without_exact_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(map(digest, texts)) == sorted({digest(r[1]) for r in rows})
    assert digest_index.without_exact_copies(no_docs).count() == 0


def test_equal_rows_and_ids_with_several_texts(spark):
    rows = [(1, "a b", 1), (1, "a b", 1), (1, "a  b", 2), (2, "a b", 3), (None, "c", 4), (None, "c", 4), (3, "d", 5), (3, "e", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key_hash long")
    kept = sorted(digest_index.without_exact_copies(docs).collect(), key=lambda r: r._key_hash)
    assert [r.text for r in kept[1:]] == ["c", "d", "e"] and kept[0].doc_id == 1 and kept[0].text in ("a b", "a  b")


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints):
    """Groups by a plain search over all pairs."""
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            group[top(a)] = top(b)
    return {p: top(p) for p in prints}


def test_simhash_groups_against_all_pairs(docs, rows):
    found = near_copies.near_copy_groups(docs).collect()
    prints = defaultdict(list)
    for row in rows:
        prints[plain_simhash(row[1])].append(row[0])
    group = components_of(list(prints))
    least = defaultdict(list)
    for p, ids in prints.items():
        least[group[p]] += [i for i in ids if i is not None]
    assert len(found) == len(rows)
    for r in found:
        p = r.fingerprint % (1 << 64)
        assert r.doc_id in prints[p]
        assert r.component_id == min(least[group[p]], default=None)


def test_any_five_positions_hold_a_posting():
    assert all(any(set(s) <= set(five) for s in near_copies.POSITIONS) for five in combinations(range(8), 5))


@pytest.mark.parametrize("large", [near_copies.LARGE_POSTING, 3])
def test_links_join_chains_and_large_groups(spark, monkeypatch, large):
    monkeypatch.setattr(near_copies, "LARGE_POSTING", large)
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for _ in range(20):  # chains whose ends are far apart
        p = rng.getrandbits(64)
        for _ in range(12):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(p)
    center = rng.getrandbits(64)
    prints |= {center ^ 1 << a ^ 1 << b for a, b in combinations(range(24), 2)}
    signed = np.array(list(prints), np.uint64).view(np.int64).tolist()
    roots = {r.node % (1 << 64): r.root % (1 << 64) for r in connected(
        near_copies.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))).collect()}
    want = components_of(list(prints))
    got = defaultdict(set)
    for p in prints:
        got[roots.get(p, p)].add(p)
    expected = defaultdict(set)
    for p, top in want.items():
        expected[top].add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_one_near_copy_stays_with_its_columns(docs, no_docs):
    kept = near_copies.without_near_copies(docs)
    groups = near_copies.near_copy_groups(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == sorted(r[0] for r in groups.select("component_id").distinct().collect() if r[0] is not None)
    assert near_copies.without_near_copies(no_docs).count() == 0


def test_one_row_stays_of_near_copies_without_ids(spark):
    words = [f"word{i}" for i in range(400)]
    base = near_copies.simhash(" ".join(words))
    texts = [" ".join([*words, f"end{i}"]) for i in range(60)]
    texts = [t for t in texts if 1 <= (near_copies.simhash(t) ^ base).bit_count() <= 3]
    assert len({near_copies.simhash(t) for t in texts}) > 1
    docs = spark.createDataFrame([(None, t) for t in [" ".join(words), *texts]] + [(None, "other")], "doc_id long, text string")
    assert near_copies.without_near_copies(docs).count() == 2
