"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size gives how often each of its documents should
be taken, say 1.3 times. Everyone is taken once; the 0.3 are probabilities
that pivotal rounding turns into 0 or 1. It takes two documents at a time and
moves mass, counted in words, from one to the other until one probability is
whole. The direction is random, so that every document keeps its probability,
and the words of the two together stay the same.

The pairs form a tree: buckets of a source's documents are folded to one open
document each, then buckets of these, up to one document per source, whose
rounding is all that the source misses its target by. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe.llm.rows import rows_of, text_hash
from hoopframe.session import reliable_checkpoint

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words.
SHARE = 1.5
#: The most often that a source is taken.
MOST = 2.0
#: Documents that one fold of the tree takes.
FAN_IN = 256

WORD = r"[^\x20\x09-\x0D]+"

_ITEM = "struct<id:bigint,text_hash:bigint,size:bigint,p:double>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _item(of: Column, p: Column) -> Column:
    return F.struct(of["id"].alias("id"), of["text_hash"].alias("text_hash"), of["size"].alias("size"), p.alias("p"))


def _meet(one: Column, other: Column, level: int) -> Column:
    """Moves words between two open documents until one has 0 or 1.

    Returns both, the whole one as ``done`` and the other as ``open``."""

    def move(words: Column) -> Column:
        # words: the most that can go to `one`, and the most that can leave it.
        goes_in = _uniform(F.lit(level), one["id"], one["text_hash"], other["id"], other["text_hash"]) * (
            words["inward"] + words["outward"]) < words["outward"]
        moved = F.when(goes_in, words["inward"]).otherwise(-words["outward"])
        p_one, p_other = one["p"] + moved / one["size"], other["p"] - moved / other["size"]
        # Which bound stopped the move says which document is whole.
        one_stops = F.when(goes_in, words["one_fills"]).otherwise(words["one_empties"])
        return F.when(one_stops, F.struct(
            _item(one, F.round(p_one)).alias("done"), _item(other, p_other).alias("open"),
        )).otherwise(F.struct(_item(other, F.round(p_other)).alias("done"), _item(one, p_one).alias("open")))

    one_has, other_has = one["p"] * one["size"], other["p"] * other["size"]
    one_lacks, other_lacks = one["size"] - one_has, other["size"] - other_has
    return _let(F.struct(
        F.least(one_lacks, other_has).alias("inward"), F.least(one_has, other_lacks).alias("outward"),
        (one_lacks <= other_has).alias("one_fills"), (one_has <= other_lacks).alias("one_empties"),
    ), move)


def _fold(items: Column, level: int) -> Column:
    """Rounds a bucket of open documents but for one: its ``open`` and the
    list ``done``. Larger ones go first, so that small ones stay open."""
    start = F.struct(F.lit(None).cast(_ITEM).alias("open"), F.array().cast(f"array<{_ITEM}>").alias("done"))

    def add(state: Column, item: Column) -> Column:
        met = _let(_meet(state["open"], item, level), lambda pair: F.struct(
            pair["open"].alias("open"), F.concat(state["done"], F.array(pair["done"])).alias("done")))
        return F.when(state["open"].isNull(), F.struct(item.alias("open"), state["done"].alias("done"))).otherwise(met)

    return F.aggregate(items, start, add)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Adds ``target``, the words to take, to one row per source.

    ``sources`` has ``source`` and ``source_size`` and is a written table.
    The mix has ``share`` of all words. A source gets a part by its weight,
    but no more than ``most`` times its size; what is above goes to the others
    by weight, until none is above."""
    ordered = reliable_checkpoint(
        sources.orderBy(F.col("source").asc_nulls_last()).withColumn("_at", F.monotonically_increasing_id()), "sources")
    # Ranks from the place within each sorted part and the parts' row counts.
    part = F.shiftright("_at", 33)
    parts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = ordered.withColumn("_part", part).join(
        F.broadcast(parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))), "_part")
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).cast("double")
    weighed = reliable_checkpoint(
        ranked.select("source", "source_size", weight.alias("_weight"), (most * F.col("source_size")).alias("_most")),
        "source-weights")

    # The level is the words per unit of weight. Each pass raises it by what
    # the sources above their limit leave over.
    level, full = 0.0, -1
    while True:
        above = F.col("_weight") * level > F.col("_most")
        total, taken, free, n = weighed.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("_most"))), F.sum(F.when(~above, F.col("_weight"))),
            F.count_if(above)).first()
        if n == full or not total or not free:
            break
        level, full = (share * total - (taken or 0.0)) / free, n
    return weighed.select("source", "source_size", F.least(F.col("_weight") * level, F.col("_most")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How often every document is taken, so that sources reach their targets.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``size``
    (its words), ``source_size``, ``target`` and ``copies``. Null texts have
    no words; documents without words are never taken. A null ``source`` is a
    source of its own, the last. Rows that are equal in id and text count
    each. Reruns give the same result. Other columns are ignored."""
    sizes = reliable_checkpoint(docs.select(
        F.col("doc_id").cast("long").alias("id"), text_hash().alias("text_hash"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).groupBy("id", "text_hash", "source", "size").count(), "sizes")
    # Equal rows are numbered, so that very many of them spread over buckets.
    rows = sizes.withColumn("nth", F.explode(F.sequence(F.lit(1), "count"))).drop("count")
    sources = reliable_checkpoint(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs")), "source-sizes")
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    plan = reliable_checkpoint(targets.join(
        sources.select(F.col("source").alias("_source"), "_docs"), F.col("source").eqNullSafe(F.col("_source")),
    ).select(
        F.col("source").alias("_source"), "source_size", "target", F.ceil(F.col("_docs") / FAN_IN).alias("_buckets"),
        F.try_divide("target", "source_size").alias("_times")), "mix-plan")

    each = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    p = F.col("_times") - F.floor("_times")
    open_rows = (F.col("size") > 0) & (p > 0)
    columns = [F.col("id").alias("doc_id"), "text_hash", "size", "source_size", "target"]
    settled = [each.filter(~open_rows | F.col("_times").isNull()).select(
        *columns, F.when(F.col("size") > 0, F.floor("_times")).otherwise(0).cast("long").alias("copies"))]

    item = F.struct("id", "text_hash", "size", p.alias("p"))
    level_rows = each.filter(open_rows).select(
        "source", "source_size", "target", "_times", "_buckets",
        F.pmod(F.xxhash64("id", "text_hash", "nth"), "_buckets").alias("_bucket"), item.alias("item"))
    levels, most_buckets = 0, plan.agg(F.max("_buckets")).first()[0] or 0
    while most_buckets:
        order = F.struct((-F.col("item.size")).alias("by"), F.xxhash64("item").alias("tie"), "item")
        folded = reliable_checkpoint(
            level_rows.groupBy("source", "source_size", "target", "_times", "_buckets", "_bucket")
            .agg(_fold(F.transform(F.sort_array(F.collect_list(order)), lambda x: x["item"]), levels).alias("state")),
            f"mix-level-{levels}")
        top = most_buckets == 1
        # The last open document of a source goes to the nearer side.
        last = F.transform(F.filter(F.array("state.open"), lambda _: F.col("_buckets") == 1),
                           lambda x: _item(x, F.round(x["p"])))
        done = folded.select("source_size", "target", "_times", F.explode(F.concat("state.done", last)).alias("item"))
        settled.append(done.select(
            F.col("item.id").alias("doc_id"), "item.text_hash", "item.size", "source_size", "target",
            (F.floor("_times") + F.col("item.p")).cast("long").alias("copies")))
        if top:
            break
        level_rows = folded.filter("_buckets > 1").select(
            "source", "source_size", "target", "_times", F.ceil(F.col("_buckets") / FAN_IN).alias("_buckets"),
            F.floor(F.col("_bucket") / FAN_IN).alias("_bucket"), F.col("state.open").alias("item"))
        levels, most_buckets = levels + 1, -(-most_buckets // FAN_IN)
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken."""
    taken = reliable_checkpoint(mix(docs), "mix")
    keys = taken.groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    repeated = not keys.filter("_rows > 1").isEmpty()
    found = rows_of(docs, keys.filter("_copies > 0").drop("_rows"), repeated)
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy", "_copies")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all documents takes of each of them."""
    mixed = mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
