"""Personal data replaced by surrogates of the same type and format.

A surrogate comes from a keyed permutation of all values of the same shape:
digits become digits, letters letters of the same script and case, and
separators stay. The same value always gets the same surrogate, so mentions
still refer to each other, and two values never share one. Any task can
compute them without a table of what others replaced. Phone numbers, cards and
IBANs are the same value however their characters are grouped.

A name is known by what stands before it. Its parts are then replaced wherever
else the text has them as whole words.

Given names of known gender are permuted among names of that gender. Other
names keep the places of their vowels and their last letter, and are permuted
again while they land on a known name, so that they can't collide with those.
"""

from __future__ import annotations

import re
from bisect import bisect
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Given names whose gender surrogates keep.
FEMALE = ("Alice Amélie Andrea Anna Barbara Camille Carmen Chloé Clara Elena Elizabeth Emily Emma Eva Hannah Helen "
          "Ines Isabel Jane Julia Karen Katharina Laura Lena Linda Lisa Lucía Maria Marie Martha Mary Nancy Olivia "
          "Patricia Paula Rachel Rosa Sarah Sofia Sophie Susan Teresa").split()
MALE = ("Adam Alexander Anton Antonio Benjamin Carlos Charles Daniel David Diego Edward Felix Frank George Hans Henri "
        "Hugo Ivan Jack James Javier John José Karl Lucas Luis Manuel Mark Martin Michael Miguel Nicolas Oliver Pablo "
        "Paul Peter Philipp Pierre Robert Thomas Victor William").split()
_GENDERS = {name: names for names in (FEMALE, MALE) for name in names}

#: Letters that stand for each other, one string per class.
_CLASSES = ["0123456789"]
for _vowels, _first, _last in (("aeiou", "a", "z"), ("аеиоуыэюя", "а", "я"), ("αεηιουω", "α", "ω")):
    _letters = [chr(c) for c in range(ord(_first), ord(_last) + 1) if c != ord("ς")]
    for _kind in (_vowels, "".join(x for x in _letters if x not in _vowels)):
        _CLASSES += [_kind, _kind.upper()]
_CLASSES += ["áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ"]
_CLASS = {c: chars for chars in _CLASSES for c in chars}

_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señora?)\b\.?"
_HONORIFIC = rf"(?:{_TITLE}|Don|Doña)"
_SAID = r"(?:[Mm]y name is|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo)"
#: Small words inside names, which surrogates keep.
_PARTICLES = "van von der den de del la las los di da dos du le ten ter zu y bin al".split()
#: Words that follow a name only as the start of another sentence.
_OPENERS = ("I The This That These Then There He She It We They You His Her And But When If Is Was Ich Er Sie Es Wir Der "
            "Die Das Und Aber Je Il Elle Nous Et Mais Yo Ella Pero").split()
_CAPITAL = "[" + "".join(c for c in map(chr, range(1 << 16)) if c.isupper()) + "]"
_NAME = rf"{_CAPITAL}[^\W\d_]*(?:(?!['’](?:s|d|ll|ve)\b)['’-][^\W\d_]+)*"
#: A run of capitalised words, with initials and particles between them.
_NAMES = (rf"{_NAME}(?:(?:(?<=\b{_CAPITAL})\.)? (?:(?:{'|'.join(_PARTICLES)}) ){{0,3}}"
          rf"(?!{_TITLE}|(?:{'|'.join(_OPENERS)})\b){_NAME})*")
#: Calling codes, none of which starts another.
_CALLING = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: What is looked for, in this order. Group 1 is replaced, what stands around
#: it only says what it is.
PATTERNS = {
    "email": r"(?<![\w.+-])([\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    "secret": r"\b(?i:password|passwd|pwd|token|secret|api[_-]?key)\b\s*[=:]\s*[\"']?([\w+/-]{6,})",
    "access_key": r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b",
    "ip": r"(?<![\d.])((?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\d|\.\d)",
    "iban": r"\b[A-Z]{2}(\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
    "card": r"(?<![\d-])(\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7})(?![\d-])",
    "ssn": r"(?<![\d-])(\d{3}-\d{2}-\d{4})(?![\d-])",
    "phone": rf"(?<![\w.])(?:{_CALLING}[ .-]?)?(\(?\d{{2,4}}\)?[ .-]\d{{3,4}}[ .-]?\d{{3,4}}|\d{{9,12}})(?![\w-])",
    "name": rf"\b(?:{_HONORIFIC}|{_SAID}) (?:{_TITLE} )*({_NAMES})",
}
_DIGIT_KINDS = {"ip", "iban", "card", "ssn", "phone"}
_COMPILED = {kind: re.compile(p) for kind, p in PATTERNS.items()}
_LETTERS = re.compile(r"[^\W\d_]+")
_WHOLE_WORD = re.compile(r"\b[^\W\d_]+\b")


def _feistel(value: int, size: int, tweak: bytes, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, or its inverse: a
    Feistel network, run again while it leaves the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mixed(turn: int, part: int) -> int:
        return int.from_bytes(blake2b(b"%d:%x:" % (turn, part) + tweak, key=key, digest_size=16).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(8)) if back else range(8):
            left, right = (right ^ mixed(turn, left), left) if back else (right, left ^ mixed(turn, right))
        value = left << half | right
        if value < size:
            return value


def _permuted(value: int, size: int, tweak: bytes, key: bytes) -> int:
    """A keyed permutation that leaves no number in place, unless it is the only
    one: each goes to the next in a secret order."""
    return _feistel((_feistel(value, size, tweak, key) + 1) % size, size, tweak, key, back=True)


def _same_shape(text: str, kind: str, key: bytes, fixed: int = 0) -> str:
    """Another text of the same shape; the last ``fixed`` letters stay."""
    end = len(text) - fixed
    classes = [_CLASS.get(c) if i < end else None for i, c in enumerate(text)]
    if kind == "secret" and re.fullmatch(r"[0-9a-f]+", text):
        classes = ["0123456789abcdef"] * len(text)
    sizes = [len(c) for c in classes if c]
    if not sizes:
        return text
    value = 0
    for c, chars in zip(text, classes):
        if chars:
            value = value * len(chars) + chars.index(c)
    # What stays and the classes of the rest are part of the permutation.
    shape = "".join(c if chars is None else chars[0] for c, chars in zip(text, classes))
    value = _permuted(value, prod(sizes), f"{kind}:{shape}".encode(), key)
    out = []
    for c, chars in zip(reversed(text), reversed(classes)):
        if chars:
            value, at = divmod(value, len(chars))
            c = chars[at]
        out.append(c)
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits`` on a payment card."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (2 - i % 2)
        total += n - 9 if n > 9 else n
    return -total % 10


def _bare(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _grouped(bare: str, like: str) -> str:
    """``bare`` with the separators of ``like``."""
    fresh = iter(bare)
    return "".join(next(fresh) if c.isalnum() else c for c in like)


def surrogate(text: str, kind: str, key: bytes) -> str:
    """What stands for ``text`` wherever it occurs as an entity of ``kind``."""
    if kind == "name":
        return _LETTERS.sub(lambda m: _name(m[0], key), text)
    if kind == "ip":
        value = _permuted(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, b"ip", key)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind == "email":  # people of one domain still share one
        local, domain = text.rsplit("@", 1)
        host, top = domain.rsplit(".", 1)
        return f"{_same_shape(local, 'email', key)}@{_same_shape(host, 'domain', key)}.{top}"
    if kind == "card":  # a valid check digit stays valid
        digits = _bare(text)
        body = _same_shape(digits[:-1], kind, key)
        check = (int(digits[-1]) - _luhn(digits[:-1]) + _luhn(body)) % 10
        return _grouped(f"{body}{check}", text)
    if kind in ("phone", "iban"):
        return _grouped(_same_shape(_bare(text), kind, key), text)
    return _same_shape(text, kind, key)


def _name(word: str, key: bytes) -> str:
    if word in _PARTICLES:
        return word
    if word in _GENDERS:
        names = _GENDERS[word]
        return names[_permuted(names.index(word), len(names), names[0].encode(), key)]
    while (word := _same_shape(word, "name", key, fixed=1)) in _GENDERS or word in _PARTICLES:
        pass
    return word


def _mentions(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Where else the text has parts of the names in ``found``."""
    parts = set()
    for a, b, kind in found:
        if kind == "name":
            words = {w for w in _LETTERS.findall(text[a:b]) if len(w) > 1 and w[0].isupper()}
            parts |= {w for w in words if w.lower() not in _PARTICLES} or words
    if not parts:
        return []
    taken, mentions = sorted(found), []
    starts = [x[0] for x in taken]
    for m in _WHOLE_WORD.finditer(text):
        if m[0] in parts:
            a, b = m.span()
            i = bisect(starts, a)
            if (not i or taken[i - 1][1] <= a) and (i == len(taken) or b <= starts[i]):
                if mentions and text[mentions[-1][1]:a] == " ":  # first and last name are one mention
                    a = mentions.pop()[0]
                mentions.append((a, b, "name"))
    return mentions


def replace_entities(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and kind, start and length of each in it.

    Where two patterns meet, the one listed first is taken."""
    found: list[tuple[int, int, str]] = []
    digits = any(d in text for d in "0123456789")
    for kind, pattern in _COMPILED.items():
        if kind == "email" and "@" not in text or kind in _DIGIT_KINDS and not digits:
            continue
        for m in pattern.finditer(text):
            a, b = m.span(1)
            at = bisect(found, (a,))  # what is found stays in order
            if a < b and (not at or found[at - 1][1] <= a) and (at == len(found) or b <= found[at][0]):
                found.insert(at, (a, b, kind))
    found += _mentions(text, found)
    parts, entities, at, length = [], [], 0, 0
    for a, b, kind in sorted(found):
        new = surrogate(text[a:b], kind, key)
        parts += [text[at:a], new]
        length += a - at
        entities.append({"kind": kind, "start": length, "length": len(new)})
        length, at = length + len(new), b
    return "".join([*parts, text[at:]]), entities


def with_surrogates(text: Column, key: str) -> Column:
    """A struct of the clean ``text`` and its ``entities`` (``kind``,
    ``start``, ``length``). A null text stays null and has none."""
    secret = blake2b(key.encode(), digest_size=32).digest()
    kind = pa.struct([("text", pa.string()), ("entities", pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int64()), ("length", pa.int64())])))])

    def replace(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if not t.is_valid else replace_entities(t.as_py(), secret) for t in texts]
        return pa.array([{"text": t, "entities": e} for t, e in rows], kind)

    replace.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    result = "struct<text: string, entities: array<struct<kind: string, start: long, length: long>>>"
    return F.arrow_udf(replace, result)(text)


def private_documents(spark: SparkSession, tables_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document with surrogates for the personal data in its text.

    ``key`` decides the surrogates. Keep it secret in production: whoever has
    it can reverse them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", with_surrogates(F.col("text"), key).alias("_clean")).select(
        "doc_id", "_clean.text", "_clean.entities", F.size("_clean.entities").alias("n_entities"))
