"""Landed game pages: classify each fetch and pull out its game document.

A page supplies a game when its HTTP status is 200 and the text of its first
``<script type="application/json">`` element parses as JSON holding a
non-empty object at ``props.pageProps.game``. Later script elements are never
consulted. Everything runs as column expressions in one narrow stage: a
regular expression finds the script, ``try_parse_json`` parses it once into a
VARIANT, and bad pages get a label instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.session import reliable_checkpoint

OK, BAD_STATUS, NO_SCRIPT, BAD_JSON, NO_GAME = "ok", "bad_status", "no_script", "bad_json", "no_game"
OUTCOMES = [OK, BAD_STATUS, NO_SCRIPT, BAD_JSON, NO_GAME]

# Comments hide markup from an HTML parser, so they are removed first. What
# looks like one inside a script is text of that script and stays: a match of
# a whole script is put back by its group.
_COMMENT = r"(?s)(<(?i:script)\b.*?</(?i:script)\s*>)|<!--.*?-->"

# Closes the array that a script's text is parsed in. The parser ignores what
# follows a complete value, so the text is one JSON value only if this marker
# comes right after it.
_END = "~end"

# The first script element (tag name in any case) whose type attribute is
# exactly application/json. The group starts at the '>' closing the opening
# tag, so a match is never empty; the body runs to the next closing script
# tag, or to the end of an unterminated page.
_JSON_SCRIPT = (
    r"(?s)<(?i:script)(?=[\s>/])[^>]*?\s(?i:type)\s*=\s*"
    r"(?:\"application/json\"|'application/json'|application/json(?=[\s>/]))"
    r"[^>]*(>.*?)(?:</(?i:script)\s*>|\z)"
)


def script_match(html: Column) -> Column:
    """The first JSON script element's body behind its leading ``>``, or
    an empty string when there is none."""
    return F.regexp_extract(F.regexp_replace(html, _COMMENT, "$1"), _JSON_SCRIPT, 1)


def script_body(match: Column) -> Column:
    """The body from a ``script_match`` result; NULL when there is none."""
    return F.when(match != "", match.substr(F.lit(2), F.length(match)))


def script_text(html: Column) -> Column:
    """Body of the first JSON script element, or NULL when there is none."""
    return script_body(script_match(html))


def spread_for_parse(pages: DataFrame) -> DataFrame:
    """Parsing and flattening are CPU-heavy and narrow. When the input has
    fewer splits than the cluster has cores (a few large files), spread the
    rows round-robin first; a large input already has enough splits and is
    left alone. A stream keeps its own splits."""
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def parsed_value(text: Column) -> Column:
    """``text`` as the first element of an array, or NULL when it isn't
    exactly one JSON value."""
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.transform(F.array(whole), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string").eqNullSafe(F.lit(_END))
        & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 2), v))[0]


def _non_empty_object(v: Column) -> Column:
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    return F.coalesce(F.size(fields) > 0, F.lit(False))


def _once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Adds column ``name`` computed by ``expr`` exactly once per row.

    The value is produced by a one-element generator. A filter on a plain
    projected column would have its defining expression copied into the
    filter when pushed down, running the regular expression or the JSON
    parse twice; a generator's output is a barrier to that copy."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Adds ``outcome`` and ``doc`` (the game document as VARIANT, only for
    usable pages) to every page row. The first failing rule names the
    outcome: bad_status, no_script, bad_json, no_game; otherwise ok.

    JSON objects may repeat a key, of which the last value counts; this sets
    ``spark.sql.variant.allowDuplicateKeys`` in the session."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = _once(spread_for_parse(pages), "_match",
                   F.when(F.col("status") == 200, script_match(F.col("html"))))
    staged = _once(staged, "_body", script_body(F.col("_match")))
    staged = _once(staged, "_parsed", parsed_value(F.col("_body")))
    staged = staged.withColumn("_game", F.try_variant_get(F.col("_parsed"), "$[0].props.pageProps.game", "variant"))
    outcome = (
        F.when(F.col("status") != 200, F.lit(BAD_STATUS))
        .when(F.col("_body").isNull(), F.lit(NO_SCRIPT))
        .when(F.col("_parsed").isNull(), F.lit(BAD_JSON))
        .when(~_non_empty_object(F.col("_game")), F.lit(NO_GAME))
        .otherwise(F.lit(OK))
    )
    return (staged.withColumn("outcome", outcome)
            .withColumn("doc", F.when(F.col("outcome") == OK, F.col("_game")))
            .drop("_match", "_body", "_parsed", "_game"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """One row per page: ``fetchId, gameId, outcome``. Non-ok rows are the
    rejects of the batch."""
    return classify_pages(pages.select("fetchId", "gameId", "status", "html")) \
        .select("fetchId", "gameId", "outcome")


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that cannot supply a game, with the reason."""
    return page_outcomes(pages).filter(F.col("outcome") != OK)


def newest_usable(outcomes: DataFrame) -> DataFrame:
    """``gameId, fetchId, fetchedAt, usablePages, totalPages`` of each game's
    newest usable page (greatest ``fetchedAt``, then greatest ``fetchId``),
    from ``gameId, fetchId, fetchedAt, outcome`` of all pages.

    Two hash aggregates with map-side combine over small columns do the pick,
    so no document is sorted or shuffled for it and a game polled thousands
    of times does not pile its pages onto one reducer."""
    ok = F.col("outcome") == OK
    at_time = outcomes.groupBy("gameId", "fetchedAt").agg(
        F.max(F.when(ok, F.col("fetchId"))).alias("_id"), F.count_if(ok).alias("_ok"), F.count(F.lit(1)).alias("_all"))
    usable_time = F.when(F.col("_ok") > 0, F.col("fetchedAt"))
    return (at_time.groupBy("gameId")
            .agg(F.max_by("_id", usable_time).alias("fetchId"), F.max(usable_time).alias("fetchedAt"),
                 F.sum("_ok").alias("usablePages"), F.sum("_all").alias("totalPages"))
            .filter(F.col("usablePages") > 0))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every page with its outcome and, if it is usable, its document:
    ``gameId, fetchId, fetchedAt, outcome, doc``, as a written table.

    Pages are parsed here and nowhere else. Later steps pick pages by the
    narrow columns and then read the documents, never the HTML again."""
    return reliable_checkpoint(
        classify_pages(pages.select("gameId", "fetchId", "fetchedAt", "status", "html"))
        .select("gameId", "fetchId", "fetchedAt", "outcome", "doc"), "parsed-pages")


def latest_docs(parsed: DataFrame) -> DataFrame:
    """One row per game with at least one usable page among ``parsed_pages``:
    its newest usable page's document, with the columns of ``newest_usable``."""
    docs = parsed.filter(F.col("outcome") == OK).select("fetchId", "doc")
    return docs.join(newest_usable(parsed), "fetchId").select(
        "gameId", "fetchId", "fetchedAt", "usablePages", "totalPages", "doc")


def latest_usable_docs(pages: DataFrame) -> DataFrame:
    """``latest_docs`` of the landed pages."""
    return latest_docs(parsed_pages(pages))


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """``newest_usable`` of the landed pages."""
    outcomes = classify_pages(pages.select("fetchId", "gameId", "fetchedAt", "status", "html"))
    return newest_usable(outcomes).select("gameId", "fetchId", "fetchedAt", "usablePages", "totalPages")
