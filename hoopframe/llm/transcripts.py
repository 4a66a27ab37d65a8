"""Roles and turns of raw chat transcripts, by a hidden Markov model.

Speaker markers in transcripts differ, are missing, or also occur inside what
someone says. The model's states are a role and whether a line begins its turn.
Each line shows a symbol: the kind of marker it starts with, its length,
whether it asks, and whether a blank line stands before it. The Viterbi path
gives each line its role; lines are then joined to turns and rendered in one
canonical form.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = [(role, begins) for role in ROLES for begins in (True, False)]

#: Words that name a speaker, by role.
MARKERS = {
    "system": "system|context|instructions?",
    "user": "user|human|q|question|customer|prompter",
    "assistant": "assistant|ai|bot|a|answer|agent|response",
}
_MARKER = re.compile(
    r"\s*(?:#+ ?|\*\*|<\|?|\[)?(?:" + "|".join(f"(?P<{role}>{names})" for role, names in MARKERS.items())
    + r"|(?P<other>[^\W\d_]\w{0,20}))(?:\*\*:|:\*\*|\|?>|\]:?|:|(?<=\w)$)\s*", re.IGNORECASE)


def line_symbols(lines: list[str]) -> list[str]:
    """What the model sees of each line."""
    symbols, blank = [], False
    for i, line in enumerate(lines):
        marker = _MARKER.match(line)
        rest = line[marker.end():] if marker else line
        size = 0 if len(rest) <= 60 else 1 if len(rest) <= 300 else 2
        symbols.append(f"{marker.lastgroup if marker else '-'}{size}{'?' if '?' in rest else ''}"
                       f"{'_' if blank else ''}{'^' if not i else ''}")
        blank = not line.strip()
    return symbols


def _signed_marker(line: str) -> re.Match | None:
    """The marker a line starts with; a word without any sign is none."""
    marker = _MARKER.match(line)
    return marker if marker and marker[0].strip() != marker[marker.lastgroup] else None


def _other_speakers(markers: list[re.Match | None], begun: list[str | None]) -> dict[str, str]:
    """Roles of the speakers that go by another name. ``begun`` has the role
    of each line that begins a turn. A speaker's name recurs, and always
    begins a turn of the same role; words like 'Note' don't."""
    roles = defaultdict(list)
    for marker, role in zip(markers, begun):
        if marker and marker["other"]:
            roles[marker["other"]].append(role)
    return {name: found[0] for name, found in roles.items() if len(found) > 1 and found[0] and len({*found}) == 1}


class RoleModel:
    """Start, transition and emission log-probabilities from counts."""

    def __init__(self, emissions: dict[tuple[int, str], int], moves: dict[tuple[int, int], int]):
        n = range(len(STATES))
        kinds = {symbol for _, symbol in emissions} | {"new"}
        seen = [sum(c for (s, _), c in emissions.items() if s == i) for i in n]
        self.unseen = [-math.log(seen[i] + 0.5 * len(kinds)) + math.log(0.5) for i in n]
        self.emits = {k: math.log(c + 0.5) - math.log(seen[k[0]] + 0.5 * len(kinds)) for k, c in emissions.items()}
        left = [sum(c for (s, _), c in moves.items() if s == i) for i in (*n, -1)]
        self.moves = {(i, j): math.log(moves.get((i, j), 0) + 0.1) - math.log(left[i] + 0.1 * len(STATES))
                      for i in (*n, -1) for j in n}

    def states(self, symbols: list[str]) -> list[int]:
        """The likeliest states of the lines, by the Viterbi algorithm. Before
        the first line stands the state -1."""
        n, back = range(len(STATES)), []
        best = None
        for symbol in symbols:
            if best is None:
                came, scores = [-1 for _ in n], [self.moves[-1, j] for j in n]
            else:
                came = [max(n, key=lambda i: best[i] + self.moves[i, j]) for j in n]
                scores = [best[came[j]] + self.moves[came[j], j] for j in n]
            best = [scores[j] + self.emits.get((j, symbol), self.unseen[j]) for j in n]
            back.append(came)
        path = [max(n, key=best.__getitem__)] if best else []
        for came in reversed(back[1:]):
            path.append(came[path[-1]])
        return path[::-1]

    def turns(self, text: str) -> list[dict]:
        """Role and text of each turn, without the markers that name its
        speaker. Other words that look like markers belong to the text."""
        lines, turns = text.split("\n"), []
        path = [STATES[state] for state in self.states(line_symbols(lines))]
        starts = [begins or not i or path[i - 1][0] != role for i, (role, begins) in enumerate(path)]
        markers = [_signed_marker(line) for line in lines]
        speakers = _other_speakers(markers, [role if start else None for (role, _), start in zip(path, starts)])
        for line, marker, (role, _), start in zip(lines, markers, path, starts):
            if start:
                if marker and (marker.lastgroup == role or speakers.get(marker["other"]) == role):
                    line = line[marker.end():]
                turns.append((role, []))
            turns[-1][1].append(line)
        said = [(role, "\n".join(lines).strip()) for role, lines in turns]
        return [{"role": role, "text": text} for role, text in said if text]


def render(turns: list[dict]) -> str:
    """The canonical form of a conversation."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def fit_roles(labelled: DataFrame) -> RoleModel:
    """A model from transcripts whose lines are labelled.

    ``labelled`` has ``text`` and ``states``, an index into ``STATES`` for
    every line; a transcript with a null state teaches nothing. Only counts of symbols and transitions are gathered; their
    number doesn't grow with the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                before, states = -1, row["states"] or []
                if None in states:
                    continue
                for symbol, state in zip(line_symbols((row["text"] or "").split("\n")), states):
                    rows += [("emits", state, symbol, -1), ("moves", before, "", state)]
                    before = state
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int32()))],
                ["kind", "state", "symbol", "then"])

    counts = labelled.select("text", "states").mapInArrow(
        count, "kind string, state int, symbol string, then int").groupBy("kind", "state", "symbol", "then").count()
    emissions, moves = {}, {}
    for kind, state, symbol, then, n in counts.collect():
        if kind == "emits":
            emissions[state, symbol] = n
        else:
            moves[state, then] = n
    return RoleModel(emissions, moves)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``conv_id``, ``turns`` (``role``, ``text``) and the rendered ``chat``
    of every transcript. A null or blank text has no turns. Other columns are
    ignored."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [model.turns(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(turns, kind), pa.array([render(t) for t in turns], pa.string())],
                ["conv_id", "turns", "chat"])

    return transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), "text").mapInArrow(
        parse, "conv_id long, turns array<struct<role: string, text: string>>, chat string")
