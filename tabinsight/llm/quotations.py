"""Reconstruct conversation threads in mail and forum archives from quoted text, using only Spark SQL.

Each message is parsed into passages by quote level. A quoted passage is joined on the hash of its normalised text to
the latest earlier message that contains it unquoted, and that message is scored on its total overlap with the quote.
A hot key, such as a greeting shared by a third of all messages, therefore costs a sort rather than a many-to-many
join. If another source could still score higher, all sources are searched, and those with identical passages are
scored once.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.llm.expressions import let, prefix_scan, text_or_empty
from tabinsight.llm.sieve import attach_sparse
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.ordering import (
    POSITION_COL,
    SLICE_COL,
    cross_slice_window,
    sort_into_slices,
    number_rows,
    repartition_by_slice,
    within_slice_window,
)
from tabinsight.runtime import checkpoint, repartition_small_input, stored

TURNS_PER_TRANSCRIPT = 64

# Weight multiplier that makes any match at the shallowest quote level outweigh all matches at deeper levels.
_MAX_QUOTE_LEVEL = 2**31
_QUOTE_MARKS = r"^(?:[ \t]*+>)*+"
# Matches mail client attribution lines ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION = r"(?iU)\b(wrote|writes|schrieb|a écrit|escribió)\b.{0,200}:\s*$"


def link_replies(messages: DataFrame) -> DataFrame:
    """Link ``(message_id, sent_at, role, text)`` rows into conversations and strip quoted text.

    Each output row has ``conversation_id`` (the root message's id), ``turn`` (the reply depth from the root),
    ``message_id``, ``parent_id``, ``quote_level``, ``sent_at``, ``role`` and the message's unquoted ``text``.

    The parent is the message quoted at the shallowest level, falling back to deeper levels if it is missing.
    Candidates are ranked by how much of the quotation they wrote, weighting each passage by its length divided by the
    logarithm of its source count. Ties go to the one whose own quotes best match the deeper levels, then the latest.

    Messages are ordered by ``sent_at``, nulls first, then by id. A message with no matched quote starts a new
    conversation. Null text is treated as empty, and long text is never truncated. Null ids, null roles and duplicate
    rows are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    node = F.struct(
        "sent_at", "message_id", F.xxhash64("role", "text").alias("digest")
    ).alias("node")
    content = F.inline_outer(
        F.array(let(_parse_quote_lines(text_or_empty()), _extract_body_and_passages))
    )
    parsed = stored(
        repartition_small_input(messages.select(node, "role", "text")).select(
            "node", "role", content
        ),
        "messages",
    )
    parents = checkpoint(_find_parents(parsed.select("node", "passages")))
    threaded = parsed.join(parents, "node", "left").join(
        _resolve_thread_roots(parents), "node", "left"
    )
    return threaded.select(
        F.coalesce("above", "node").message_id.alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("turn"),
        "node.message_id",
        F.col("parent.message_id").alias("parent_id"),
        F.col("level").alias("quote_level"),
        "node.sent_at",
        "role",
        F.col("body").alias("text"),
    )


def build_transcripts(
    linked: DataFrame, turns: int = TURNS_PER_TRANSCRIPT
) -> DataFrame:
    """Group ``link_replies`` output into chat ``messages`` in reply order, splitting long conversations into parts."""
    keyed = linked.withColumn("thread", F.struct("conversation_id"))
    ranked = number_rows(
        keyed, ["turn", "sent_at", "message_id", F.xxhash64("role", "text")], ["thread"]
    )
    message = F.struct("role", F.col("text").alias("content")).alias("said")
    ordered = F.sort_array(F.collect_list(F.struct("row_no", message)))
    return ranked.groupBy("conversation_id", F.expr(f"row_no DIV {turns} AS part")).agg(
        ordered.said.alias("messages")
    )


def _parse_quote_lines(text: Column) -> Column:
    """Split text into lines with their quote ``level`` and normalised text (``normal``), dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))
        normalised = F.trim(
            F.regexp_replace(
                F.lower(line), rf"{_QUOTE_MARKS}\h*+|\h{{2,}}+|[\h&&[^ ]]", " "
            )
        )
        return F.struct(
            line.alias("line"), level.alias("level"), normalised.alias("normal")
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.when(
                F.get(lines, i + 1).normal == "", F.get(lines, i + 2)
            ).otherwise(F.get(lines, i + 1))
            return F.coalesce(
                next_line.level > line.level, F.lit(False)
            ) & line.normal.rlike(_ATTRIBUTION)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    return let(F.transform(F.split(text, r"\r?\n"), parse_line), drop_attributions)


def _extract_body_and_passages(lines: Column) -> Column:
    """Return the unquoted body and a hash of each line and paragraph (ignoring line wrapping) at every quote level."""

    def is_paragraph_boundary(i: Column, offset: int) -> Column:
        line = F.get(lines, i)
        neighbour = F.get(lines, i + offset)
        return (line.normal != "") & F.coalesce(
            (neighbour.normal == "") | (neighbour.level != line.level), F.lit(True)
        )

    def build_passage(level: Column, text: Column) -> Column:
        return F.struct(
            F.xxhash64(text).alias("passage"),
            level.alias("level"),
            F.length(text).alias("size"),
        )

    def build_paragraph(start: Column, end: Column) -> Column:
        joined = F.array_join(
            F.transform(F.sequence(start, end), lambda i: F.get(lines, i).normal), " "
        )
        return let(joined, lambda text: build_passage(F.get(lines, start).level, text))

    indices = F.transform(lines, lambda _, i: i)
    starts = F.filter(indices, lambda i: is_paragraph_boundary(i, -1))
    ends = F.filter(indices, lambda i: is_paragraph_boundary(i, 1))
    non_empty_lines = F.filter(lines, lambda line: line.normal != "")
    line_passages = F.transform(
        non_empty_lines, lambda line: build_passage(line.level, line.normal)
    )
    passages = let(
        F.sort_array(
            F.concat(F.zip_with(starts, ends, build_paragraph), line_passages)
        ),
        _deduplicate_sorted,
    )
    body = F.btrim(
        F.array_join(F.filter(lines, lambda line: line.level == 0).line, "\n"),
        F.lit("\n"),
    )
    return F.struct(body.alias("body"), passages.alias("passages"))


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(ordered, lambda entry, i: ~entry.eqNullSafe(F.get(ordered, i - 1)))


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find each reply's ``parent``: the message that best matches its quotes at the shallowest matched ``level``."""
    passages = parsed.select("node", F.inline("passages"))
    quotations = _with_deeper_levels(
        stored(_collect_quotations(passages, _MAX_QUOTE_LEVEL), "quotations"), passages
    )
    passage_keys = F.transform(
        "passages", lambda entry: _passage_key_at_depth(entry.passage, entry.level)
    )
    source_passages = parsed.select(
        F.col("node").alias("source"), passage_keys.alias("held")
    )
    sources = F.array_distinct("quoted.source")
    single_source = quotations.filter(F.size(sources) == 1).select(
        "node", sources[0].alias("parent"), "level"
    )
    multi_source = quotations.filter(F.size(sources) > 1)
    if multi_source.isEmpty():
        return single_source

    def select_best(scored: DataFrame) -> DataFrame:
        return scored.groupBy("node", "level").agg(
            F.max(F.struct("size", "source")).alias("best")
        )

    latest_sources = multi_source.withColumn("source", F.explode(sources)).join(
        source_passages.distinct(), "source"
    )
    initial_best = checkpoint(
        select_best(latest_sources.withColumn("size", _matched_length()))
    )
    candidates = _find_candidate_parents(
        multi_source.join(initial_best, ["node", "level"]), source_passages
    )
    final_best = select_best(
        initial_best.select("node", "level", "best.*").unionByName(candidates)
    )
    return single_source.union(final_best.select("node", "best.source", "level"))


def _collect_quotations(passages: DataFrame, scale: int) -> DataFrame:
    """Collect each reply's ``quoted`` passages at the shallowest ``level`` that has a source, rarest first."""
    counts = (
        passages.filter("level = 0")
        .groupBy("passage")
        .agg(F.count("*").alias("writers"))
    )
    with_counts = (
        LookupTable(counts.filter("writers > 1"), ["passage"])
        .attach(_find_passage_sources(passages), "left")
        .fillna(1, ["writers"])
    )
    weight = (F.ceil(F.col("size") / F.log2(F.col("writers") + 1)) * scale).alias(
        "size"
    )
    quoted = F.sort_array(
        F.collect_list(F.struct("writers", "passage", weight, "source"))
    )
    return (
        _top_ranked_per_message(with_counts, "level")
        .groupBy("node", "level")
        .agg(let(quoted, _deduplicate_sorted).alias("quoted"))
    )


def _passage_key_at_depth(passage: Column, depth: Column) -> Column:
    """Return a passage's join key: its hash if unquoted, otherwise that hash combined with the quote depth."""
    return F.when(depth == 0, passage).otherwise(F.xxhash64(passage, depth))


def _with_deeper_levels(quotations: DataFrame, passages: DataFrame) -> DataFrame:
    """Add deeper passages, which the parent itself must have quoted, as tie-breakers where sources may tie."""
    may_tie = (F.col("quoted")[0].writers > 1) | (
        F.size(F.array_distinct("quoted.source")) > 1
    )
    ambiguous = LookupTable(
        quotations.filter(may_tie).select("node", F.col("level").alias("base")),
        ["node"],
    )
    if not ambiguous.size:
        return quotations
    passage = F.col("passage")
    level = F.col("level")
    base = F.col("base")
    deeper = attach_sparse(ambiguous, passages, "inner").filter("level > base")
    reply_keys = checkpoint(
        deeper.withColumns(
            {"passage": _passage_key_at_depth(passage, level - base), "level": base}
        )
    )
    source_keys = passages.filter("level > 0").withColumns(
        {"passage": _passage_key_at_depth(passage, level), "level": F.lit(0)}
    )
    matched = attach_sparse(
        LookupTable(reply_keys.select("passage").distinct(), ["passage"]),
        source_keys,
        "semi",
        hot_keys=True,
    )
    context = _collect_quotations(
        matched.unionByName(reply_keys.drop("base")), 1
    ).withColumnRenamed("quoted", "context")
    combined = F.sort_array(F.concat("quoted", F.coalesce("context", F.array()))).alias(
        "quoted"
    )
    with_context = (
        quotations.filter(may_tie)
        .join(context, ["node", "level"], "left")
        .select("node", "level", combined)
    )
    return quotations.filter(~may_tie).union(checkpoint(with_context))


def _matched_length() -> Column:
    """Sum the sizes of the ``quoted`` passages that also appear in ``held``."""
    matched = F.filter("quoted", lambda quote: F.array_contains("held", quote.passage))
    return F.aggregate(
        matched, F.lit(0).cast("bigint"), lambda total, quote: total + quote.size
    )


def _find_candidate_parents(
    quotations: DataFrame, source_passages: DataFrame
) -> DataFrame:
    """Return ``(node, level, size, source)`` candidates, including the top source if it beats the current ``best``.

    A source's score is bounded by the total weight of its rarest matching passage and all more common ones, so only
    passages whose bound beats ``best`` are looked up. Single-source passages are skipped, because their only source
    is also the latest and has already been scored.
    """

    def prune_passages(quoted: Column) -> Column:
        def keep_if_viable(quote: Column, bound: Column) -> Column:
            return F.when(
                F.struct(bound.alias("size"), quote.source.alias("source"))
                > F.col("best"),
                quote.passage,
            )

        upper_bounds = prefix_scan(quoted.size.cast("array<bigint>"), operator.add)
        return F.array_distinct(
            F.array_compact(F.zip_with(quoted, upper_bounds, keep_if_viable))
        )

    shared = quotations.withColumn(
        "quoted", F.filter("quoted", lambda quote: quote.writers > 1)
    )
    unresolved = checkpoint(
        shared.withColumn("leads", let(F.reverse("quoted"), prune_passages)).filter(
            "size(leads) > 0"
        )
    )
    passage_lookup = LookupTable(
        unresolved.select(F.explode("quoted.passage").alias("passage")).distinct(),
        ["passage"],
    )
    matched = passage_lookup.attach(
        source_passages.select("source", F.explode("held").alias("passage")), "semi"
    )
    passage_sets = checkpoint(
        matched.groupBy("source").agg(
            F.sort_array(F.collect_set("passage")).alias("held")
        )
    )
    distinct_sets = (
        passage_sets.groupBy("held")
        .agg(F.min("source").alias("earliest"))
        .withColumn("passage", F.explode("held"))
    )

    candidates = LookupTable(distinct_sets, ["passage"]).attach(
        unresolved.withColumn("passage", F.explode("leads"))
    )
    scored = (
        candidates.filter("earliest < node")
        .withColumn("size", _matched_length())
        .filter("size >= best.size")
    )
    # Hash each passage set and treat it as a single passage to find its latest earlier source.
    reply_keys = scored.select(
        "node", F.xxhash64("held").alias("passage"), "level", "size"
    )
    source_keys = passage_sets.select("source", F.xxhash64("held"), F.lit(0), F.lit(0))
    return _find_passage_sources(
        _top_ranked_per_message(reply_keys, F.desc("size"))
        .distinct()
        .union(source_keys)
    ).drop("passage")


def _top_ranked_per_message(df: DataFrame, order_by: Column | str) -> DataFrame:
    """Return the top-ranked rows for each message, including ties."""
    rank = F.rank().over(Window.partitionBy("node").orderBy(order_by))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _find_passage_sources(passages: DataFrame) -> DataFrame:
    """Match each quoted passage to its ``source``, the latest earlier message that contains it unquoted.

    To avoid skew, passages are sorted by hash and time into equal-sized slices, so a frequent one spans many tasks.
    Only the last unquoted passage of each slice is carried forward to the next.
    """
    ordered = sort_into_slices(passages, ["passage", "node", F.desc("level")])
    unquoted = F.when(F.col("level") == 0, F.struct(POSITION_COL, "passage", "node"))
    preceding = F.max("last").over(
        cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        ordered.groupBy(SLICE_COL)
        .agg(F.max(unquoted).alias("last"))
        .select(SLICE_COL, preceding.alias("earlier"))
    )
    latest_in_slice = F.last(unquoted, ignorenulls=True).over(
        within_slice_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    quotes = (
        repartition_by_slice(ordered)
        .withColumn("near", latest_in_slice)
        .filter("level > 0")
        .join(F.broadcast(carryover), SLICE_COL)
    )
    latest = F.coalesce("near", "earlier")
    matched = quotes.filter(latest.passage == F.col("passage"))
    return matched.select(
        "node", "passage", "level", "size", latest.node.alias("source")
    )


def _resolve_thread_roots(parents: DataFrame) -> DataFrame:
    """Find each reply's root (``above``) and ``depth`` by pointer jumping, doubling the distance per iteration."""
    pending = parents.selectExpr(
        "node", "parent AS above", "1L AS depth", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while pending.count():
        ancestors = reduce(DataFrame.union, resolved, pending).toDF(
            "above", "higher", "more", "at_top"
        )
        jump_exprs = (
            "coalesce(higher, above) AS above",
            "depth + coalesce(more, 0) AS depth",
        )
        # Both sides are materialised, so Spark can split a partition skewed by a message with many replies.
        joined = pending.join(ancestors, "above", "left")
        updated = checkpoint(
            joined.selectExpr("node", *jump_exprs, "coalesce(at_top, true) AS arrived")
        )
        pending = updated.filter("NOT arrived")
        resolved.append(updated.filter("arrived"))
    return reduce(DataFrame.union, resolved, pending).drop("arrived")
