"""The most similar seasons of other players, found exactly.

Profiles are cut into boxes of about a thousand points. A first pass finds, within
its own box, how far a profile has to look; a second one visits only boxes that
come that near. So work grows with the number of profiles, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.seasons import season_of
from hoopframe.session import reliable_checkpoint

FIGURES = ["points", "reboundsTotal", "assists", "steals", "blocks", "turnovers"]
NEAREST = 10
#: Profiles in a box, and the most that are sampled to place the boxes.
BOX_SIZE = 1000
SAMPLE = 200_000
#: Distances that are held at a time.
PAIRS = 1 << 17
_POINT = "point bigint, " + ", ".join(f"{f} double" for f in FIGURES)


def season_profiles(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """``personId, season, vector``: means over played games, each divided by
    its standard deviation over all profiles. A figure that never varies is 0."""
    dated = games.filter("gameDate IS NOT NULL").select("gameId", season_of("gameDate").alias("season"))
    means = (
        player_box.filter("numMinutes > 0").select("personId", "gameId", *FIGURES).join(dated, "gameId")
        .groupBy("personId", "season").agg(*[F.avg(f).alias(f) for f in FIGURES]).dropna(subset=FIGURES))
    means = reliable_checkpoint(means, "season-means")
    spread = means.agg(*[F.when(F.max(f) > F.min(f), F.stddev_pop(f)).alias(f) for f in FIGURES]).first()
    return means.select("personId", "season", F.array(
        *[F.col(f) / spread[f] if spread[f] else F.lit(0.0) for f in FIGURES]).alias("vector"))


def box_tree(points: np.ndarray, size: float, numbers: Iterator[int]):
    """Cuts all of space into boxes that hold at most ``size`` of the distinct
    ``points`` each. A cut is (side, value, what is below, the rest); a box is
    its number."""
    if len(points) <= max(size, 1):
        return next(numbers)
    side = int(np.argmax(np.ptp(points, axis=0)))
    values = np.unique(points[:, side])
    cut = np.median(points[:, side])
    cut = cut if cut > values[0] else values[1]
    below = points[:, side] < cut
    return side, cut, box_tree(points[below], size, numbers), box_tree(points[~below], size, numbers)


def own_boxes(tree, points: np.ndarray) -> np.ndarray:
    """The number of the box that each point lies in."""
    boxes, todo = np.zeros(len(points), np.int64), [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, tuple):
            side, cut, lower, upper = node
            below = points[rows, side] < cut
            todo += [(lower, rows[below]), (upper, rows[~below])]
        else:
            boxes[rows] = node
    return boxes


def boxes_within(tree, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of points and numbers of boxes, for each box that comes as near
    to the point as its ``reach``. Only cuts near a point are followed."""
    none = np.zeros(0, np.int64)
    found, todo = [(none, none)], [(tree, np.arange(len(points)), np.zeros(points.shape))]
    while todo:
        node, rows, gaps = todo.pop()
        if not isinstance(node, tuple):
            found.append((rows, np.full(len(rows), node)))
        elif len(rows):
            side, cut, lower, upper = node
            past = points[rows, side] - cut
            for child, gap in ((lower, past), (upper, -past)):
                wider = gaps.copy()
                wider[:, side] = np.maximum(gaps[:, side], gap)
                near = (wider ** 2).sum(axis=1) <= reach[rows] ** 2
                todo.append((child, rows[near], wider[near]))
    rows, boxes = zip(*found)
    return np.concatenate(rows), np.concatenate(boxes)


def _squares(asked: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances of all ``vectors`` to a block of points at a time."""
    step = max(1, PAIRS // len(vectors))
    for start in range(0, len(asked), step):
        block = asked[start:start + step]
        total = np.zeros((len(block), len(vectors)))
        for side in range(vectors.shape[1]):
            apart = block[:, side, None] - vectors[:, side]
            total += np.multiply(apart, apart, out=apart)
        yield slice(start, start + len(block)), total


def _enough(rows: pd.DataFrame) -> int:
    """How many of the nearest rows hold ``NEAREST`` of other players, whoever
    of them asks."""
    return NEAREST + int(rows["personId"].value_counts().iloc[0])


def _reach(rows: pd.DataFrame) -> pd.DataFrame:
    """How far each point of a box has to look; without end if the box has too
    few other players."""
    points, n = rows.drop_duplicates("point")[["point", *FIGURES]], _enough(rows)
    far = np.full(len(points), np.inf)
    if n <= len(rows):
        for part, squares in _squares(points[FIGURES].to_numpy(), rows[FIGURES].to_numpy()):
            far[part] = np.sqrt(np.partition(squares, n - 1, axis=1)[:, n - 1])
    # A little more, so that rounding hides no row.
    return points.assign(reach=far * (1 + 1e-9) + 1e-12)


def _look(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a box that each asking point can need."""
    if asking.empty or rows.empty:
        return pd.DataFrame({"point": [], "distance": [], "personId": [], "season": []})
    found, n = [], _enough(rows)
    points, reach = asking["point"].to_numpy(), asking["reach"].to_numpy()
    asked, vectors = asking[FIGURES].to_numpy(), rows[FIGURES].to_numpy()
    for part, squares in _squares(asked, vectors):
        limit = reach[part] ** 2
        many = np.flatnonzero(np.count_nonzero(squares <= limit[:, None], axis=1) > n)
        if len(many):
            limit[many] = np.partition(squares[many], n - 1, axis=1)[:, n - 1]
        at, row = np.nonzero(squares <= limit[:, None])
        distance = np.sqrt(((vectors[row] - asked[part][at]) ** 2).sum(axis=1))
        found.append(rows[["personId", "season"]].iloc[row].assign(point=points[part][at], distance=distance))
    return pd.concat(found)[["point", "distance", "personId", "season"]]


def similar_player_seasons(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """The ten seasons of other players that are nearest to each player's season
    in points, rebounds, assists, steals, blocks and turnovers per game.

    Equal profiles are looked up once. Of very many equal ones, only as many are
    offered as similar as can be needed: ten seasons each of eleven players."""
    profiles = reliable_checkpoint(season_profiles(player_box, games), "season-profiles")
    points = reliable_checkpoint(
        profiles.select("vector").distinct().withColumn("point", F.monotonically_increasing_id()), "points")
    share = min(1.0, SAMPLE / max(points.count(), 1))
    drawn = [r.vector for r in (points if share == 1 else points.sample(share, seed=1)).select("vector").collect()]
    numbers = count()
    tree = box_tree(np.array(drawn).reshape(-1, len(FIGURES)), max(BOX_SIZE * share, 20 * (share < 1)), numbers)
    boxes = next(numbers)
    # Boxes are small but take long, so their number sets that of the tasks.
    tasks = min(boxes, max(200, boxes // 20))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(box=own_boxes(tree, rows[FIGURES].to_numpy()))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at, box = boxes_within(tree, rows[FIGURES].to_numpy(), rows["reach"].to_numpy())
            yield rows.iloc[at].assign(box=box)

    profiles = reliable_checkpoint(profiles.join(points, "vector"), "numbered-profiles")
    offered = (
        profiles.filter("personId IS NOT NULL").withColumn("_n", F.row_number().over(Window.partitionBy("point", "personId").orderBy("season")))
        .filter(F.col("_n") <= NEAREST)
        .withColumn("_n", F.dense_rank().over(Window.partitionBy("point").orderBy("personId")))
        .filter(F.col("_n") <= NEAREST + 1)
        .select("personId", "season", "point", *[F.col("vector")[i].alias(f) for i, f in enumerate(FIGURES)]))
    boxed = reliable_checkpoint(
        offered.mapInPandas(place, f"personId bigint, season int, {_POINT}, box bigint"), "boxed").repartition(tasks, "box")
    asking = boxed.groupBy("box").applyInPandas(_reach, f"{_POINT}, reach double").mapInPandas(
        visit, f"{_POINT}, reach double, box bigint").repartition(tasks, "box")
    near = asking.groupBy("box").cogroup(boxed.groupBy("box")).applyInPandas(
        _look, "point bigint, distance double, personId bigint, season int")
    lists = near.groupBy("point").agg(F.sort_array(F.collect_list(F.struct("distance", "personId", "season"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n.personId != F.col("personId")), 1, NEAREST)
    return profiles.join(lists, "point").select("personId", "season", F.posexplode(others).alias("at", "other")).select(
        "personId", "season", (F.col("at") + 1).alias("rank"), F.col("other.personId").alias("similarPersonId"),
        F.col("other.season").alias("similarSeason"), "other.distance")
