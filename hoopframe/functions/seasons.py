"""Season arithmetic: a season starts in July, so a game in
January 2027 belongs to season 2026."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_of(game_date: Column | str) -> Column:
    d = F.col(game_date) if isinstance(game_date, str) else game_date
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1).cast("int")
