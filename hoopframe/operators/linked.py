"""Linear equations that tie the nodes of a weighted graph together.

Solved for all groups of a table at once by the conjugate gradient method.
A pass is a join of links with the current values, two aggregates and a written
table, so neither the driver nor any task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.session import reliable_checkpoint

#: A group is solved when what is left of its right side is this small a part.
TOLERANCE = 1e-6


def _pass(state: DataFrame, links: DataFrame) -> DataFrame:
    """One conjugate gradient step, which also hands every node the smallest
    label among its neighbours. ``moving`` says whether either did anything."""
    pulls = links.join(state.selectExpr("grp", "node AS other", "step", "label"), ["grp", "other"]).selectExpr(
        "grp", "node", "part * step AS pull", "label AS near")
    # A node's own row comes along, so that one aggregate brings all together.
    own = state.selectExpr("grp", "node", "struct(scale, given, value, rest, step, label) AS own")
    moved = pulls.unionByName(own, allowMissingColumns=True).groupBy("grp", "node").agg(
        F.expr("sum(pull) AS pull"), F.expr("min(near) AS near"), F.expr("max(own) AS own")
    ).selectExpr("grp", "node", "near", "own.*", "own.step - pull AS bend")
    sums = moved.groupBy("grp").agg(*map(F.expr, (
        "sum(rest * rest) AS rr", "sum(step * bend) AS pq", "sum(rest * bend) AS rq", "sum(bend * bend) AS qq",
        "sum(given * given) AS gg")))
    # Solved groups stand still, as further steps would only follow rounding
    # errors. After a drop so deep that rounding hides it, the search starts
    # afresh (turn 0).
    sums = (
        sums.selectExpr("*", f"rr > gg * {TOLERANCE ** 2} AS unsolved")
        .selectExpr("*", "if(unsolved AND pq > 0, rr / pq, 0D) AS length")
        .selectExpr("*", "rr - 2 * length * rq + length * length * qq AS left")
        .selectExpr("grp", "unsolved", "length", "if(left > rr * 1e-9, left / rr, 0D) AS turn"))
    return moved.join(sums, "grp").selectExpr(
        "grp", "node", "scale", "given", "value + length * step AS value", "rest - length * bend AS rest",
        "rest - length * bend + turn * step AS step", "least(label, near) AS label",
        "unsolved OR near < label AS moving")


def solve_linked(links: DataFrame, surplus: DataFrame) -> DataFrame:
    """Values ``x`` with ``sum over links of weight * (x[node] - x[other]) =
    surplus[node]`` for every node, and mean 0 over every set of linked nodes.

    ``links`` has ``grp, node, other, weight``, each link in both directions
    with a positive weight, and no link from a node to itself; ``surplus`` has
    ``grp, node, surplus``, every linked node once. The surplus must add up to
    0 in every linked set. Returns ``grp, node, value``.

    The equations are scaled by each node's total weight, which keeps the
    passes few where some nodes have many more links than others."""
    total = links.groupBy("grp", "node").agg((1 / F.sqrt(F.sum("weight"))).alias("scale"))
    given = F.col("surplus") * F.col("scale")
    state = reliable_checkpoint(surplus.join(total, ["grp", "node"]).select(
        "grp", "node", "scale", given.alias("given"), F.lit(0.0).alias("value"), given.alias("rest"),
        given.alias("step"), F.col("node").alias("label")), "solver")
    other = state.select("grp", F.col("node").alias("other"), F.col("scale").alias("other_scale"))
    links = reliable_checkpoint(
        links.join(total, ["grp", "node"]).join(other, ["grp", "other"]).select(
            "grp", "node", "other", (F.col("weight") * F.col("scale") * F.col("other_scale")).alias("part")), "links")
    # Without rounding, as many passes as nodes solve any group.
    most = 2 * (state.groupBy("grp").count().agg(F.max("count")).first()[0] or 0) + 20
    for _ in range(most):
        state = reliable_checkpoint(_pass(state, links), "solver")
        if not state.agg(F.max("moving")).first()[0]:
            break
    else:
        raise ArithmeticError(f"equations are not solved after {most} passes; does the surplus add up to 0?")
    value = F.col("value") * F.col("scale")
    level = state.groupBy("grp", "label").agg(F.avg(value).alias("level"))
    return state.join(level, ["grp", "label"]).select("grp", "node", (value - F.col("level")).alias("value"))
