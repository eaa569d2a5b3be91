"""Redact personal data (PII) and the terms that could be used to re-identify it.

The protected *entities* are the values matched by the detectors. Masking an entity is not enough
if a term in the same text, such as a rare name, occurs almost exclusively with it. Following Sánchez
and Batet ("C-sanitized", 2016), an entity's information content is -log p(entity), of which a term
discloses log(p(entity | term) / p(entity)), their pointwise mutual information. Both are estimated
from document frequencies over the whole corpus. A term above the disclosure threshold is replaced
with its most specific safe generalisation, or removed if there is none.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.expressions import bind, with_pushdown_barrier
from termloom.llm.columns import (
    fingerprint,
    unnest_columns,
    to_valid_utf8,
    nest_columns,
)
from termloom.llm.near_duplicates import cluster_near_duplicates
from termloom.llm.spans import (
    Detector,
    find_all_spans,
    drop_nested_spans,
    replace_spans,
    with_replacement,
)
from termloom.plans.lookup import Lookup
from termloom.plans.sizing import fits_broadcast
from termloom.plans.skew import count_rows_per_key
from termloom.workspace.scratch import materialize, passing_scratch, new_scratch_path

REDACTION_PLACEHOLDER = "[REMOVED]"
_TERM_DETECTOR = Detector("term", r"[\p{L}\p{N}\p{M}]++")


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    has_valid_checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), has_valid_checksum
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers don't affect what matches. They prevent a long run of
# letters or digits from being retried at every position or overflowing the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, clue="+"),
)


def leading_characters(term: Column) -> Column:
    """Generalise ``94107`` to ``941*``. Return null for terms of three characters or fewer."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Rules that determine when a term discloses an entity.

    A *term* is a lower-cased run of letters and digits. It co-occurs with an entity in every
    document that contains both, at any distance. It is sanitised if it discloses more than the
    fraction ``max_disclosure`` of the entity's information content, and the two co-occur in at
    least ``min_texts`` texts that are not exact or near-duplicates of one another. If a single
    text were enough, every rare word in it would qualify.

    ``generalisations`` map a term to increasingly general forms, or to null if no such form exists.
    A taxonomy can be used as a generalisation through a map lookup.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.8
    min_texts: int = 2
    generalisations: Sequence[Callable[[Column], Column]] = (leading_characters,)

    def forms(self, term: Column) -> Column:
        """Return an array of the term (level 0) followed by its generalisations."""
        return F.array(term, *(generalise(term) for generalise in self.generalisations))


def redact_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``spans``, an array of ``(start, rank, end, kind, replacement)``, and ``sanitised``.

    Each detected entity produces a span of its detector's kind. Each occurrence of a disclosing
    term produces a span of kind ``term``, but only in documents that also contain the entity, so
    documents without personal data are unchanged. Spans are sorted by start, then by detector. A
    null text has no spans and stays null. Duplicate rows get the same spans, and each counts as a
    separate document.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "revealing-spans")
    with passing_scratch(spark):
        disclosing_spans = _find_disclosing_spans(
            docs.select(to_valid_utf8().alias("text")), policy
        )
        span_lookup = Lookup.save(disclosing_spans, "fingerprint", folder=scratch_path)

    def mask_span(span: Column) -> Column:
        return with_replacement(
            span, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )

    rows = nest_columns(
        docs, doc_id=F.col("doc_id"), fingerprint=fingerprint(to_valid_utf8())
    )
    rows = span_lookup.attach(rows, "terms", spread_by=["doc_id"], how="left")
    entity_spans = F.transform(
        find_all_spans(F.col("text"), policy.detectors), mask_span
    )
    rows = rows.withColumn("text", to_valid_utf8("row.text")).withColumn(
        "spans",
        with_pushdown_barrier(
            F.sort_array(F.concat(entity_spans, F.coalesce("terms", F.array())))
        ),
    )
    redacted_text = F.when(
        F.isnotnull("row.text"), replace_spans(F.col("text"), F.col("spans"))
    )
    return unnest_columns(
        rows.withColumn("sanitised", redacted_text), "spans", "sanitised"
    )


def _find_disclosing_spans(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(fingerprint, terms)``: the spans of disclosing terms in each text that has any."""
    entity_texts = materialize(_texts_with_entities(texts, policy), "holders")
    mentions = materialize(
        _recurring_mentions(entity_texts, texts.count(), policy), "mentions"
    )
    candidate_forms = materialize(
        _find_candidate_forms(entity_texts, mentions, texts, policy), "suspects"
    )
    pairs = _build_entity_form_pairs(candidate_forms, mentions)
    disclosing_pairs = Lookup.save(_filter_disclosing_pairs(pairs, policy), "pair")
    evidence = disclosing_pairs.attach(pairs, spread_by=["fingerprint"])
    evidence = materialize(
        evidence.select("pair", "fingerprint", "level", "terms"), "evidence"
    )

    def is_safe(form: Column, level: Column) -> Column:
        return form.isNotNull() & ~F.array_contains("levels", level)

    first_safe_form = F.get(F.filter(policy.forms(F.col("term")), is_safe), 0)
    replacements = (
        _filter_corroborated_pairs(evidence, entity_texts, policy)
        .select("fingerprint", "level", F.explode("terms").alias("term"))
        .groupBy("fingerprint", "term")
        .agg(F.collect_set("level").alias("levels"))
        .filter(F.array_contains("levels", 0))
        .select(
            "fingerprint",
            "term",
            F.coalesce(first_safe_form, F.lit(REDACTION_PLACEHOLDER)).alias("instead"),
        )
    )
    replacements = materialize(replacements, "decisions")
    occurrences = (
        entity_texts.join(replacements.select("fingerprint").distinct(), "fingerprint")
        .select(
            "fingerprint",
            F.explode(drop_nested_spans(_find_token_spans(policy))).alias("span"),
        )
        .filter(F.col("span.kind") == _TERM_DETECTOR.kind)
        .withColumn("term", F.lower("span.value"))
    )
    spans = F.collect_list(with_replacement(F.col("span"), F.col("instead"))).alias(
        "terms"
    )
    return (
        occurrences.join(replacements, ["fingerprint", "term"])
        .groupBy("fingerprint")
        .agg(spans)
    )


def _texts_with_entities(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the distinct texts that contain an entity, with ``entities`` and ``copies`` count."""
    entities = F.transform(
        find_all_spans(F.col("text"), policy.detectors), _normalize_entity
    )
    return (
        texts.withColumn("entities", with_pushdown_barrier(F.array_distinct(entities)))
        .filter(F.size("entities") > 0)
        .groupBy("text", "entities")
        .agg(F.count("*").alias("copies"))
        .withColumn("fingerprint", fingerprint(F.col("text")))
    )


def _recurring_mentions(
    entity_texts: DataFrame, num_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``(entity, fingerprint, prior, form_limit)`` for each recurring entity in each text.

    A form that occurs in more than ``form_limit`` documents can't exceed the disclosure threshold,
    even if it occurs in every document containing the entity. Entities that occur in exactly the
    same texts are disclosed by the same forms, so only one representative is kept.
    """
    mentions = entity_texts.select(
        F.explode("entities").alias("entity"), "fingerprint", "copies"
    )
    prior = F.col("with_entity") / num_docs
    form_limit = F.ceil(F.col("with_entity") * F.pow(prior, policy.max_disclosure - 1))
    recurring_entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            F.bit_xor(F.xxhash64("fingerprint")).alias("which_texts"),
        )
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("which_texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .select("entity", prior.alias("prior"), form_limit.alias("form_limit"))
    )
    return Lookup.save(recurring_entities, "entity").attach(
        mentions.drop("copies"), "prior", "form_limit", spread_by=["fingerprint"]
    )


def _find_candidate_forms(
    entity_texts: DataFrame,
    mentions: DataFrame,
    texts: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return each text's forms rare enough to disclose one of its entities, with their ``terms``."""
    form_limits = mentions.groupBy("fingerprint").agg(
        F.max("form_limit").alias("form_limit")
    )
    candidate_texts = entity_texts.join(form_limits, "fingerprint")
    shared_forms = (
        _explode_distinct_forms(candidate_texts, policy).groupBy("form").count()
    )
    shared_forms = materialize(
        shared_forms.filter(F.col("count") >= policy.min_texts).select("form"), "shared"
    )
    forms = (
        candidate_texts.select(
            "fingerprint",
            "copies",
            "form_limit",
            F.explode(_distinct_terms()).alias("term"),
        )
        .select("*", F.posexplode(policy.forms(F.col("term"))).alias("level", "form"))
        .filter(F.isnotnull("form"))
        .withColumn("form", F.xxhash64("level", "form"))
    )
    return (
        Lookup.save(_form_document_frequencies(texts, shared_forms, policy), "form")
        .attach(forms, "with_form", spread_by=["fingerprint"])
        .filter(F.col("with_form") <= F.col("form_limit"))
        .groupBy("fingerprint", "copies", "form", "level", "with_form")
        .agg(F.collect_list("term").alias("terms"))
    )


def _build_entity_form_pairs(
    candidate_forms: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Pair each candidate form with each entity in the same text that it could disclose.

    A text can produce up to entities * forms rows, so its forms are spread across all partitions
    to avoid skew.
    """
    form_counts = count_rows_per_key(candidate_forms, "fingerprint").withColumnRenamed(
        "_rows", "forms"
    )
    entity_lookup = Lookup.save(
        mentions.join(form_counts, "fingerprint"), "fingerprint", rows="forms"
    )
    num_partitions = int(
        candidate_forms.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_forms = candidate_forms.repartition(
        num_partitions, "fingerprint", "form"
    )
    return (
        entity_lookup.attach(
            repartitioned_forms, "entity", "prior", "form_limit", spread_by=["form"]
        )
        .filter(F.col("with_form") <= F.col("form_limit"))
        .withColumn("pair", F.xxhash64("entity", "form"))
    )


def _filter_disclosing_pairs(pairs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the entity-form pairs that exceed the disclosure threshold."""
    prior = F.col("prior")
    posterior = F.col("with_both") / F.col("with_form")
    return (
        pairs.groupBy("pair", "prior", "with_form")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .filter(F.log(posterior / prior) > -policy.max_disclosure * F.log(prior))
        .select("pair")
    )


def _filter_corroborated_pairs(
    evidence: DataFrame, entity_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Keep the evidence for pairs that occur in at least ``min_texts`` near-duplicate clusters.

    Only the texts referenced by ``evidence`` are clustered.
    """
    if evidence.isEmpty():
        return evidence
    evidence_texts = entity_texts.join(
        evidence.select("fingerprint").distinct(), "fingerprint"
    )
    texts_with_ids = evidence_texts.withColumn(
        "doc_id", F.monotonically_increasing_id()
    )
    clusters = cluster_near_duplicates(materialize(texts_with_ids, "witnesses")).select(
        "fingerprint", "class_id"
    )
    clustered_evidence = Lookup.save(clusters, "fingerprint").attach(
        evidence, "class_id", spread_by=["pair"]
    )
    support = clustered_evidence.groupBy("pair").agg(
        F.count_distinct("class_id").alias("classes")
    )
    corroborated_pairs = Lookup.save(
        support.filter(F.col("classes") >= policy.min_texts), "pair"
    )
    return corroborated_pairs.attach(evidence, spread_by=["fingerprint"])


def _form_document_frequencies(
    texts: DataFrame, required_forms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``(form, with_form)``: the document frequency of each form across the corpus.

    The result is restricted to ``required_forms`` only if that table is small enough to broadcast.
    """
    forms = _explode_distinct_forms(texts, policy)
    if fits_broadcast(required_forms):
        forms = forms.join(F.broadcast(required_forms), "form", "left_semi")
    return forms.groupBy("form").agg(F.count("*").alias("with_form"))


def _explode_distinct_forms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one ``form`` row for each distinct form in each text."""

    def forms_by_level(terms: Column) -> Column:
        generalised = (
            F.array_distinct(F.transform(terms, generalise))
            for generalise in policy.generalisations
        )
        return F.array(terms, *generalised)

    return (
        texts.select(
            F.posexplode(bind(_distinct_terms(), forms_by_level)).alias(
                "level", "forms"
            )
        )
        .select("level", F.explode("forms").alias("form"))
        .select(F.xxhash64("level", "form").alias("form"))
    )


def _distinct_terms() -> Column:
    """Return a text's distinct terms, lower-cased individually to match how spans are handled."""
    raw_terms = F.regexp_extract_all("text", F.lit(_TERM_DETECTOR.pattern), 0)
    return F.array_distinct(F.transform(raw_terms, lambda term: F.lower(term)))


def _find_token_spans(policy: DisclosurePolicy) -> Column:
    return find_all_spans(F.col("text"), [*policy.detectors, _TERM_DETECTOR])


def _normalize_entity(span: Column) -> Column:
    """Hash a mention to an entity key, ignoring case, spaces, hyphens and parentheses."""
    return F.xxhash64(span["kind"], F.translate(F.lower(span["value"]), " -()", ""))
