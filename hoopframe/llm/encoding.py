"""Token ids of whole texts, with a memory of the words seen before."""

from __future__ import annotations

import os
from string import punctuation

import numpy as np


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unprintable_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as one printable character:
    the printable Latin-1 bytes as themselves, the others from U+0100 on."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in kept]
    return {b: 0x100 + i for i, b in enumerate(others)}


class _IdBytes(dict):
    """The four bytes of each id."""

    def __missing__(self, i: int) -> bytes:
        self[i] = i.to_bytes(4, "little")
        return self[i]


_ID_BYTES = _IdBytes()


class _Pieces(dict):
    """Ids of pieces of text by piece; a missing one is encoded and kept.

    ``before`` is what stands before each piece: a space or nothing.
    """

    def __init__(self, tokenizer, before: str, bare: _Pieces | None, max_size: int):
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._letters = unprintable_letters()
        self._before, self._mark = before, before.translate(self._letters)
        self._bare, self._max_size = self if bare is None else bare, max_size

    def whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and max(piece) < "\u0250":
            # A run of letters is one unit of the tokenizer's pattern, so its
            # merge table can be asked directly.
            word = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self._letters)
            ids = b"".join([_ID_BYTES[t.id] for t in self._model.tokenize(self._mark + word)])
        elif (head := piece.rstrip(punctuation)) != piece and head.isalpha():
            # So is the punctuation after it.
            ids = self[head] + self._bare[piece[len(head):]]
        elif "\n" in piece and not _spaced(*(cut := piece.split("\n", 1))):
            return self[cut[0]] + self._bare["\n"] + self._bare[cut[1]]
        else:
            ids = self.whole(self._before + piece)
        if len(self) >= self._max_size:
            self.clear()
        self[piece] = ids
        return ids


def _spaced(left: str, right: str) -> bool:
    """Whether a line break between the two belongs to a longer white run."""
    return not left or not right or left[-1].isspace() or right[0].isspace()


def single_spaced(text: str) -> bool:
    """Whether line breaks and spaces are the only white space and no space
    stands beside another or beside a line break."""
    return not ("  " in text or " \n" in text or "\n " in text) and text.replace("\n", "").isprintable()


class WordEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer never joins a character and the single space after it,
    so a text can be cut before each of its spaces and every piece encoded by
    itself. The ids of each piece are remembered, which saves most of the
    work, as words repeat. Texts with runs of white space are encoded whole,
    because such runs can span a cut. ``max_words`` bounds the memory: a full
    memory is emptied.

    Ids come as little-endian unsigned 32-bit integers in one bytes object.
    Strings of special tokens in a text get their ids, as by default in the
    tokenizers library; with ``plain`` they are ordinary text.
    """

    def __init__(self, path: str, max_words: int = 600_000, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = plain
        self._special = [] if plain else [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._first = _Pieces(tokenizer, "", None, max_words // 4)
        self._words = _Pieces(tokenizer, " ", self._first, max_words)

    def encode(self, text: str) -> bytes:
        if not single_spaced(text) or any(s in text for s in self._special):
            return self._first.whole(text)
        first, *words = text.split(" ")
        return self._first[first] + b"".join(map(self._words.__getitem__, words))

    def words(self, words: list[str]) -> bytes:
        """The ids of words that each stand after a space."""
        return b"".join(map(self._words.__getitem__, words))
