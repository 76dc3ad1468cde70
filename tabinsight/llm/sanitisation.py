"""Information-theoretic sanitisation of personal data (Sánchez and Batet 2016), in Spark SQL.

Masking an address is not enough if a nearby nickname or street name identifies the same person. Each identifier
is a protected entity ``c`` with information content ``IC(c) = -log p(c)``, of which a term ``t`` discloses
``PMI(c, t) = log(p(c, t) / (p(c) p(t)))``. If the PMI is at least ``IC(c) / strictness``, the term is sanitised in
every text, including those that do not mention the entity. It is generalised to a prefix, like a truncated postcode,
or removed if the prefix also reaches the threshold.

Probabilities are fractions of all distinct texts, and a term co-occurs with an entity if a text contains both, at
any distance. A term is paired only with the entities for which it is rare enough to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.expressions import (
    trim_overlapping_spans,
    let,
    find_match_spans,
    replace_spans,
    text_or_empty,
)
from tabinsight.llm.identifiers import SPANS_SCHEMA, find_identifier_spans
from tabinsight.llm.sieve import attach_sparse, split_by_possible_match
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint, repartition_small_input, stored

GENERALISED, REMOVED = "generalised", "removed"

_TERM = r"[\p{L}\p{M}\p{N}]{3,}+"
_KEPT_LETTERS = 3
# Texts with more entities than this, such as directory pages, are salted to spread the term join across tasks.
ENTITIES_PER_LOT = 32


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities to protect and how strictly.

    ``names`` are protected in addition to the detected identifiers. A ``strictness`` of 1 sanitises only terms that
    fully disclose an entity; larger values sanitise more. A term must co-occur with the entity in at least
    ``min_texts`` distinct texts. With 1, a word whose only occurrence is in a text with an identifier is sanitised,
    which catches rare surnames; larger values require repeated co-occurrence.
    """

    names: Sequence[str] = ()
    strictness: float = 1.05
    min_texts: int = 1


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the replaced ``spans`` of the original text for each row.

    Spans have ``start``, ``end`` and ``kind``, and are ordered by kind (terms last), then by start. Identifiers
    become tags such as ``[EMAIL]``; if two overlap, the earlier takes precedence. A term exactly at the threshold is
    sanitised. Null text is treated as empty, and long texts are not truncated. Duplicate texts and rows count once
    in the statistics, but each produces an output row. Null ids are kept, other columns are ignored, and empty input
    returns no rows.
    """
    texts = repartition_small_input(
        documents.select("doc_id", text_or_empty().alias("text"))
    )
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    detection = let(find_identifier_spans(F.col("text"), policy.names), _with_mentions)
    detections = stored(
        texts.select("digest", F.inline_outer(F.array(detection))), "identifiers"
    )
    terms = _find_revealing_terms(texts, detections, policy)
    identifiers = (
        detections.filter("size(identifiers) > 0")
        .select("digest", "identifiers")
        .distinct()
    )
    annotated = attach_sparse(
        LookupTable(identifiers.join(terms, "digest", "full"), ["digest"]),
        texts,
        "left",
        hot_keys=True,
    )

    empty_spans = F.array().cast(SPANS_SCHEMA)
    annotated = annotated.withColumn(
        "identifiers", F.coalesce("identifiers", empty_spans)
    )
    term_spans = F.when(F.isnull("terms"), empty_spans).otherwise(
        _term_spans(F.col("identifiers"), F.col("terms"))
    )
    annotated = annotated.select(
        "doc_id",
        "text",
        F.explode_outer(F.array(F.concat("identifiers", term_spans))).alias("spans"),
    )
    sanitised_text = replace_spans(
        F.col("text"), trim_overlapping_spans(F.col("spans")), _replacement
    )
    return annotated.select(
        "doc_id",
        F.when(F.size("spans") > 0, sanitised_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.transform("spans", lambda span: span.dropFields("value")).alias("spans"),
    )


def _generalise_term(term: Column) -> Column:
    return F.concat(
        F.left(term, F.least(F.shiftright(F.length(term), 1), F.lit(_KEPT_LETTERS))),
        F.lit("*"),
    )


def _extract_terms(text: Column) -> Column:
    """Return a text's distinct lowercase terms and their generalisations, which are scored like any other term."""
    words = F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TERM), 0), lambda word: F.lower(word)
        )
    )
    return let(
        words, lambda terms: F.array_union(terms, F.transform(terms, _generalise_term))
    )


def _mask_identifiers(identifiers: Column) -> Column:
    """Replace the identifiers in the text with spaces, so that their parts are not extracted as terms."""
    return replace_spans(
        F.col("text"),
        trim_overlapping_spans(identifiers),
        lambda span: F.repeat(F.lit(" "), span.end - span.start),
    )


def _with_mentions(identifiers: Column) -> Column:
    """Build a struct of the identifiers, their distinct entities and, if there are any, all terms in the text."""
    entities = F.array_distinct(
        F.transform(identifiers, lambda span: F.xxhash64(span.kind, span.value))
    )
    # The raw values are no longer needed, so clear them to keep them out of scratch storage.
    redacted_spans = F.transform(
        identifiers, lambda span: span.withField("value", F.lit(""))
    )
    terms = F.when(
        F.size(identifiers) > 0, _extract_terms(_mask_identifiers(identifiers))
    )
    return F.struct(
        redacted_spans.alias("identifiers"),
        entities.alias("entities"),
        terms.alias("terms"),
    )


def _find_revealing_terms(
    texts: DataFrame, detections: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``digest`` and a ``terms`` map from term to sanitisation action for each text with revealing terms."""
    total = detections.select("digest").distinct().count()
    pii_texts = stored(
        detections.filter("size(entities) > 0")
        .drop("identifiers")
        .dropDuplicates(["digest"]),
        "mentions",
    )
    mentions = pii_texts.select("digest", F.explode("entities").alias("entity"))
    context_terms = pii_texts.select("digest", F.explode("terms").alias("term"))
    candidates = checkpoint(
        _find_candidate_terms(mentions, context_terms, total, policy)
    )

    corpus_terms = texts.select(
        "digest", F.explode_outer(_extract_terms(F.col("text"))).alias("term")
    )
    corpus_hits, context_hits = (
        split_by_possible_match(df, candidates, ["term"])[0]
        for df in (corpus_terms, context_terms)
    )
    # Use the masked terms for texts with identifiers; otherwise an address would inflate the count of a name inside it.
    non_pii_hits = LookupTable(pii_texts.select("digest"), ["digest"]).attach(
        corpus_hits.distinct(), "anti", hot_keys=False
    )
    occurrences = checkpoint(non_pii_hits.unionByName(context_hits))
    term_counts = occurrences.groupBy("term").count().join(candidates, "term")
    revealing_terms = checkpoint(term_counts.filter("count <= most").select("term"))

    removal_lookup = revealing_terms.select(
        F.col("term").alias("general"), F.lit(REMOVED).alias("action")
    )
    generalisations = revealing_terms.filter(~F.col("term").endswith("*")).withColumn(
        "general", _generalise_term(F.col("term"))
    )
    term_actions = (
        generalisations.join(removal_lookup, "general", "left")
        .fillna(GENERALISED, ["action"])
        .drop("general")
    )
    action_map = F.map_from_entries(F.collect_list(F.struct("term", "action")))
    return (
        LookupTable(term_actions, ["term"])
        .attach(occurrences)
        .groupBy("digest")
        .agg(action_map.alias("terms"))
    )


def _find_candidate_terms(
    mentions: DataFrame,
    context_terms: DataFrame,
    total: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return each ``term`` that may disclose an entity and ``most``, the maximum document frequency at which it does."""
    entity_counts = mentions.groupBy("entity").agg(
        F.expr("count(*) AS n_entity"), F.expr("bit_xor(xxhash64(digest)) AS at")
    )
    # Entities in exactly the same texts have identical statistics, so one can represent a whole address list.
    entity_groups = entity_counts.filter(F.col("n_entity") >= policy.min_texts).groupBy(
        "n_entity", "at"
    )
    # PMI >= IC / strictness holds while the term's document frequency is at most ``slack`` times the co-occurrence count.
    slack = F.exp(F.log(F.lit(total) / F.col("n_entity")) * (1 - 1 / policy.strictness))
    entities = LookupTable(
        entity_groups.agg(F.min("entity").alias("entity"))
        .drop("at")
        .withColumn("slack", slack),
        ["entity"],
    )
    frequency_limit = F.col("n_entity") * F.col("slack")
    max_frequency = entities.table.agg(F.max(frequency_limit)).first()[0] or 0

    # A term's count in texts with identifiers is a lower bound on its corpus count, and n_both <= n_entity.
    rare_terms = (
        context_terms.groupBy("term")
        .agg(F.count("*").alias("n_least"))
        .filter(F.col("n_least") <= max_frequency)
    )
    terms = LookupTable(
        rare_terms.filter(F.col("n_least") >= policy.min_texts), ["term"]
    ).attach(context_terms)
    pairs = _pair_terms_with_entities(
        terms, checkpoint(entities.attach(mentions))
    ).filter(F.col("n_least") <= frequency_limit)
    cooccurrences = pairs.groupBy("entity", "slack", "term", "n_least").agg(
        F.count("*").alias("n_both")
    )
    term_groups = cooccurrences.filter(F.col("n_both") >= policy.min_texts).groupBy(
        "term", "n_least"
    )
    return (
        term_groups.agg(F.expr("max(n_both * slack) AS most"))
        .filter("n_least <= most")
        .drop("n_least")
    )


def _pair_terms_with_entities(terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join each term to the entities in the same text, salting texts with many entities to limit skew."""
    bucket_counts = mentions.groupBy("digest").agg(
        F.ceil(F.count("*") / ENTITIES_PER_LOT).alias("lots")
    )
    skewed_texts = LookupTable(bucket_counts.filter("lots > 1"), ["digest"])
    terms, mentions = (
        skewed_texts.attach(df, "left", hot_keys=False).fillna(1, ["lots"])
        for df in (terms, mentions)
    )
    replicated_terms = terms.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    )
    return replicated_terms.join(
        mentions.withColumn("lot", F.pmod("entity", "lots")), ["digest", "lots", "lot"]
    )


def _term_spans(identifiers: Column, term_actions: Column) -> Column:
    def to_span(word: Column) -> Column:
        return F.struct(
            word.start,
            word.end,
            F.try_element_at(term_actions, F.lower(word.value)),
            word.value,
        )

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span.kind == kind)

    word_spans = F.transform(
        let(_mask_identifiers(identifiers), lambda text: find_match_spans(text, _TERM)),
        to_span,
    ).cast(SPANS_SCHEMA)
    return let(
        word_spans,
        lambda spans: F.concat(
            filter_by_kind(spans, GENERALISED), filter_by_kind(spans, REMOVED)
        ),
    )


def _replacement(span: Column) -> Column:
    tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
    return F.when(span.kind == GENERALISED, _generalise_term(span.value)).otherwise(tag)
