"""Fingerprint trees, surrogates and transcripts."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from hoopframe.llm import merkle, surrogates, transcripts
from pyspark.sql import functions as F

KEY = b"a key for the tests"


def test_neighbours_and_edited_texts(docs, no_docs, rows):
    found = merkle.compare_neighbours(docs.filter("doc_id <> 502")).collect()
    kept = sorted(((r[0], r[1] or "") for r in rows if r[0] not in (None, 502)), reverse=True)
    got = {r.doc_id: r for r in found}
    assert len(found) == len(kept)
    prints = defaultdict(set)
    for i, (doc_id, text) in enumerate(kept):
        after, n, r = kept[(i + 1) % len(kept)][1], len(text) // 3, got[doc_id]
        edited = text[:len(text) - n] + after[:n]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == merkle.fingerprint(text) and r.edited_fingerprint == merkle.fingerprint(edited)
        assert r.near_next == merkle.likeness(r.fingerprint, merkle.fingerprint(after))
        assert 0 <= r.near_edited <= 1 and (edited != text or r.near_edited == 1)
        prints[r.fingerprint].add(text)
    assert all(len(texts) == 1 for texts in prints.values())
    assert merkle.compare_neighbours(no_docs).count() == 0
    assert merkle.compare_neighbours(docs).count() == len(rows)


def test_short_texts_stay_alike_after_an_edit():
    text = "A short note on rivers and stones."
    edited = text[:-len(text) // 3] + "something else"
    assert merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(edited)) >= 0.4
    assert merkle.likeness(merkle.fingerprint(text), merkle.fingerprint("Nothing in common with it at all.")) == 0


def test_edits_are_located():
    lines = [f"Line {i} says {i * i} things about rivers and stones." for i in range(80)]
    old, new = "\n".join(lines), "\n".join([*lines[:40], "A new line.", *lines[40:]])
    assert [new[a:b] for a, b in merkle.changed_spans(old, new)] == ["A new line.\n"]
    assert merkle.changed_spans(old, old) == [] and merkle.changed_spans("", "") == []


def test_edits_of_long_lines_stay_local():
    rng = random.Random(2)
    line = " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(1700))
    for new, start, end in ((f"A heading of a text\n{line}", 0, 20), (f"{line[:3000]}X{line[3000:]}", 3000, 3001),
                            (f"X{line}", 0, 1)):
        assert merkle.likeness(merkle.fingerprint(line), merkle.fingerprint(new)) > 0.95
        spans = merkle.changed_spans(line, new)
        assert spans and all(start - 250 < a and b < end + 250 for a, b in spans)
        assert any(a <= start < b for a, b in spans)


def test_surrogates_keep_type_format_and_distinctness():
    rng = random.Random(5)
    cards = []
    for _ in range(300):  # invented numbers with valid check digits
        body = "4" + "".join(rng.choices("0123456789", k=14))
        cards.append(body + str(surrogates._luhn(body)))
    new = [surrogates.surrogate(c, "card", KEY) for c in cards]
    assert len({*new}) == len({*cards}) and all(surrogates._luhn(c[:-1]) == int(c[-1]) for c in new)
    for kind, values in {
        "name": [*surrogates.FEMALE, *surrogates.MALE, "Zora", "Igor", "Ольга", "Zo"],
        "ip": [f"10.0.{i}.7" for i in range(256)], "phone": [f"(555) 010-{i:04}" for i in range(2000)],
        "email": [f"p{i}@mail.example.org" for i in range(500)],
    }.items():
        new = [surrogates.surrogate(v, kind, KEY) for v in values]
        assert len({*new}) == len({*values})
        assert new == [surrogates.surrogate(v, kind, KEY) for v in values]
    assert surrogates.surrogate("Maria", "name", KEY) in surrogates.FEMALE
    assert surrogates.surrogate("555-010", "phone", KEY) != surrogates.surrogate("555-010", "phone", b"other")


def test_all_personal_data_goes(docs, rows):
    # Invented personal data.
    text = ("Mrs. Maria Miller (maria.m@example.org, +1 (555) 010-1234) pays with 4111 1111 1111 1111 from 10.1.2.3; "
            "password=hunter22x, ssn 078-05-1120. Mr. Miller writes to maria.m@example.org.")
    clean, found = surrogates.replace_entities(text, KEY)
    for value in ("Maria", "Miller", "maria.m", "010-1234", "4111 1111", "10.1.2.3", "hunter22x", "078-05-1120"):
        assert value not in clean
    by_kind = defaultdict(list)
    for e in found:
        by_kind[e["kind"]].append(clean[e["start"]:e["start"] + e["length"]])
    assert by_kind["email"][0] == by_kind["email"][1]
    assert by_kind["name"][0].split()[1] == by_kind["name"][1].split()[0]
    same = docs.select("text", surrogates.with_surrogates(F.col("text"), "k").alias("c")).collect()
    assert len(same) == len(rows) and all(r.c.text == r.text for r in same if not r.c.entities)


def test_every_mention_of_a_name_goes():
    # Invented people.
    for text, parts in {
        "Weber is in. Dr. Anna Weber called. Weber said Anna's car broke; Anna Weber's, not Webern's.": ("Anna", "Weber"),
        "Mr. John Paul Smith left. The Smith house is empty.": ("John", "Paul", "Smith"),
        "Frau Dr. Lena van der Holt and Mr. J. F. Kern met. I saw Holt, then Kern.": ("Lena", "Holt", "Kern"),
        "My name is Zora Smith-Kern. The Kern family knows Mrs. O'Malley. Malley waits.": ("Zora", "Smith", "Kern", "Malley"),
    }.items():
        clean, found = surrogates.replace_entities(text, KEY)
        want = text
        for part in parts:
            want = re.sub(rf"\b{part}\b", surrogates.surrogate(part, "name", KEY), want)
            assert not re.search(rf"\b{part}\b", clean)
        assert clean == want
        assert all(clean[e["start"]].isupper() and e["kind"] == "name" for e in found)


def test_numbers_are_the_same_however_they_are_grouped():
    # Invented numbers.
    for kind, forms in {
        "phone": ["(743) 555-3824", "743-555-3824", "+1 743 555 3824", "+17435553824", "7435553824"],
        "iban": ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
    }.items():
        cleaned = [surrogates.replace_entities(f"It is {x}.", KEY) for x in forms]
        assert all([e["kind"] for e in found] == [kind] for _, found in cleaned)
        bare = {re.sub(r"\W", "", text[e["start"]:e["start"] + e["length"]]) for text, (e,) in cleaned}
        assert len(bare) == 1 and not bare & {"7435553824", "89370400440532013000"}
        assert [re.sub(r"\d", "0", text) for text, _ in cleaned] == [re.sub(r"\d", "0", f"It is {x}.") for x in forms]


def test_roles_of_unseen_transcripts(spark, docs):
    """Chats made up for the test, with a marker missing now and then."""
    rng = random.Random(9)

    def chat():
        lines, states, turns = [], [], []
        for k in range(rng.randint(2, 8)):
            role = ("user", "assistant")[k % 2]
            said = " ".join(rng.choices("tell me more about rivers please".split(), k=4 if role == "user" else 90))
            mark = {"user": "User: ", "assistant": "Bot: "}[role] if rng.random() > 0.1 else ""
            lines += [mark + said, "And so on."]
            states += [transcripts.STATES.index((role, True)), transcripts.STATES.index((role, False))]
            turns.append({"role": role, "text": said + "\nAnd so on."})
        return "\n".join(lines), states, turns

    known = [chat()[:2] for _ in range(200)]
    model = transcripts.fit_roles(spark.createDataFrame(known, "text string, states array<int>"))
    held = [chat() for _ in range(100)]
    frame = spark.createDataFrame([(i, c[0]) for i, c in enumerate(held)] + [(None, None), (7, " ")], "conv_id long, text string")
    found = transcripts.parse_transcripts(frame, model).collect()
    right = [[t.asDict() for t in r.turns] == held[r.conv_id][2] for r in found if r.turns]
    assert len(found) == 102 and len(right) == 100 and sum(right) >= 95
    assert found[0].chat.startswith("<|user|>\n")


def test_no_text_is_lost_with_markers():
    """Chats made up for the test, read by a model in which any marker or
    single word begins a turn and speakers take turns."""
    user, bot = (transcripts.STATES.index((role, True)) for role in ("user", "assistant"))
    emissions = {(state, f"{kind}0{first}"): 50 for state, own in ((user, "user"), (bot, "assistant"))
                 for kind in (own, "other", "-") for first in ("", "^")}
    model = transcripts.RoleModel(emissions, {(-1, user): 99, (user, bot): 99, (bot, user): 99})
    for text, said in {
        "Thanks\nBot: Welcome": ["Thanks", "Welcome"],
        "Thanks": ["Thanks"],
        "User: Hi\nNote: see below\nUser: Fine\nAnswer": ["Hi", "Note: see below", "Fine", "Answer"],
        "Anna: Hi\nOtto: Hello\nAnna: Bye\nOtto: Ciao": ["Hi", "Hello", "Bye", "Ciao"],
    }.items():
        turns = model.turns(text)
        assert [t["text"] for t in turns] == said
        assert [t["role"] for t in turns] == ["user", "assistant", "user", "assistant"][:len(said)]


def test_only_line_feeds_end_a_line_and_unknown_roles_teach_nothing(spark):
    """Made-up chats, one with a role that the model doesn't have."""
    rows = [(f"User: how is it\fgoing {i}?\nAssistant: fine\x85thanks", [2, 4]) for i in range(30)] + [("Tool: 7\nUser: ok", [None, 2])]
    model = transcripts.fit_roles(spark.createDataFrame(rows, "text string, states array<int>"))
    assert model.turns(rows[0][0]) == [{"role": "user", "text": "how is it\fgoing 0?"}, {"role": "assistant", "text": "fine\x85thanks"}]


def test_the_likeliest_of_all_paths_is_found(spark):
    rng = random.Random(2)
    kinds = ["user0", "assistant0", "-0", "-1?"]
    emissions = {(s, k): rng.randint(0, 9) for s in range(len(transcripts.STATES)) for k in kinds}
    moves = {(i, j): rng.randint(0, 9) for i in range(-1, len(transcripts.STATES)) for j in range(len(transcripts.STATES))}
    model = transcripts.RoleModel(emissions, moves)

    def chance(path, symbols):
        return sum(model.moves[i, j] + model.emits[j, k] for i, j, k in zip((-1, *path), path, symbols))

    for _ in range(20):
        symbols = rng.choices(kinds, k=4)
        best = max(chance(p, symbols) for p in product(range(len(transcripts.STATES)), repeat=4))
        assert abs(chance(model.states(symbols), symbols) - best) < 1e-9


def test_no_known_name_stays_whatever_the_key():
    for key in range(40):
        for name in surrogates.FEMALE + surrogates.MALE:
            assert surrogates.surrogate(name, "name", b"%d" % key) != name
    for names in (surrogates.FEMALE, surrogates.MALE):
        assert {surrogates.surrogate(n, "name", b"k") for n in names} == {*names}
