"""Encoding, the token store and packing against the tokenizer itself."""

import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoopframe.llm import packing, token_store
from hoopframe.llm.encoding import WordEncoder, tokenizer_file


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_give_the_ids_of_whole_texts(rows, encode):
    encoder = WordEncoder(tokenizer_file(), max_words=50)
    rng = random.Random(1)
    random_texts = ["".join(rng.choices("ab é.,'\n\t 1　ǅ\x1ć_s", k=rng.randint(0, 30))) for _ in range(2000)]
    for text in [r[1] or "" for r in rows] + random_texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encode(text), repr(text)


@pytest.mark.parametrize("n", [0, 1, 8, 511, 512, 513, 3000])
def test_levels_give_every_id_back(n):
    ids = np.random.default_rng(n).choice([3, 255, 256, 50_256, 65_536, 1 << 25], n).astype(np.uint32)
    levels = token_store.encode_levels(ids)
    assert token_store.decode_levels(levels).tolist() == ids.tolist()
    assert [token_store.token_at(levels, i) for i in range(n)] == ids.tolist()


def test_store_keeps_order_places_and_ids(spark, docs, rows, encode, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_token_store(docs, path, tokenizer_file(), end_id=2)
    found = token_store.document_checksums(token_store.read_segments(spark, path)).orderBy("start").collect()
    assert len(found) == len(rows)
    at = 0
    for row in found:
        assert row.start == at
        at += row.n_tokens
    ids = [r.doc_id if r.doc_id is not None else -1 for r in found]
    assert ids == sorted(ids)
    want = sorted((r[0] or 0, crc([*encode(r[1]), 2])) for r in rows)
    assert sorted((r.doc_id or 0, r.ids_crc32) for r in found) == want


def test_store_of_no_documents(spark, no_docs, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_token_store(no_docs, path, tokenizer_file(), end_id=2)
    assert token_store.document_checksums(token_store.read_segments(spark, path)).count() == 0


def test_fullest_choice_against_all_choices():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        best = max(t for ks in product(*(range(n + 1) for n in counts.values()))
                   if (t := sum(k * x for k, x in zip(ks, counts))) <= 20)
        chosen = packing.fullest_choice(counts, 20)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= counts[k] for k, n in chosen.items())


def test_long_pieces_are_not_tried_one_by_one():
    class Counts(dict):
        asked = 0

        def __getitem__(self, length):
            self.asked += 1
            return super().__getitem__(length)

    counts = Counts({length: 1 for length in range(1, 1024)})
    assert packing.fullest_choice(counts, 1024) == {511: 1, 513: 1}
    assert counts.asked < 5


def test_packed_pieces_are_all_ids_once_without_padding(docs, rows, encode):
    pieces = packing.pack_documents(docs, tokenizer_file(), end_id=0).collect()
    sequences, bytes_of = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(p.ids) // 4
        sequences[p.sequence_id].append(p)
        bytes_of[p.doc_id, p.doc_tokens].append(p)
    for members in sequences.values():
        end = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end == 1024 or end & (end - 1) == 0
    assert sum(p.length for p in pieces) == sum(len(encode(r[1])) + 1 for r in rows)
    for row in rows:
        if row[0] is not None and row[0] != 502:
            ids = [*encode(row[1]), 0]
            parts = sorted(bytes_of[row[0], len(ids)], key=lambda p: p.start)
            assert b"".join(p.ids for p in parts) == np.array(ids, "<u4").tobytes()


def test_packing_no_documents(no_docs):
    assert packing.pack_documents(no_docs, tokenizer_file(), end_id=0).count() == 0
