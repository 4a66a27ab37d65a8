"""Samples of bounded size in which every class has its share."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DRAWS = 1 << 30


def class_quotas(counts: dict, rows: int) -> dict:
    """How many of ``rows`` each class gives: as many as the others, or all it
    has, whose rest the larger ones share. Every class gives one at least."""
    quotas, left = {}, rows
    for i, name in enumerate(sorted(counts, key=counts.get)):
        quotas[name] = min(counts[name], max(1, left // (len(counts) - i)))
        left -= quotas[name]
    return quotas


def drawn(draw: Column, label: Column, counts: dict, quotas: dict) -> Column:
    """Which rows to gather, by their hash ``draw``: a few more than the
    quotas, so that chance leaves no class short. ``within_quotas`` takes the
    surplus away."""
    limits = [x for name, quota in quotas.items() for x in (
        F.lit(name), F.lit(int(min(1.0, (quota + 4 * quota ** 0.5 + 12) / counts[name]) * DRAWS)))]
    return F.pmod(draw, F.lit(DRAWS)) < F.create_map(*limits)[label]


def within_quotas(table: pa.Table, label: str, quotas: dict) -> pa.Table:
    """The first rows of each class, as many as its quota."""
    seen, kept = Counter(), []
    for name in table[label].to_pylist():
        seen[name] += 1
        kept.append(seen[name] <= quotas[name])
    return table.filter(pa.array(kept, pa.bool_()))
