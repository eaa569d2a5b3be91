"""Credential detection and redaction, using a trigram index to skip most regex evaluations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.expressions import with_pushdown_barrier
from termloom.llm import trigram_index
from termloom.llm.columns import unnest_columns, to_valid_utf8, nest_columns
from termloom.llm.spans import Detector, find_spans, replace_spans, with_replacement
from termloom.llm.trigram_queries import build_trigram_query
from termloom.plans.lookup import Lookup

REDACTED = "[REDACTED]"
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6


BASE_RULES = (
    Detector("assign", _ASSIGNMENT_PATTERN, _has_long_value),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Detector(
        "private_key",
        r"-{5}BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}(?:\s*+[A-Za-z0-9+/=]{16,}+)*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-{5}END [A-Z ]{0,20}PRIVATE KEY-{5})?",
    ),
    Detector("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Detector("bearer", r"(?i)authorization: ?bearer [\w.~+/-]{16,}+=*+"),
    Detector("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)"),
    Detector(
        "service_token",
        r"(?<!\w)(?:gh[opsu]_\w{36,}+|xox[abp]-[\w-]{20,}+|AIza[\w-]{35})",
    ),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Detector] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans``, an array of ``(start, rank, end, kind, replacement)``, to every document.

    A rule with required trigrams runs only on texts whose postings satisfy its trigram query;
    other rules run on every text. The result is the same as running all rules on all texts.
    ``index`` is an optional index written by ``trigram_index.save_index`` for these documents.

    Spans are sorted by start, then by rule, and spans from different rules may overlap. A null or
    empty text has no spans. Rows with a null or duplicate id are scanned like any other.
    """
    return unnest_columns(_with_spans(docs, rules, index), "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Detector] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Redact the spans found by ``scan_secrets`` in each document's ``text``. Null stays null."""
    redacted_text = replace_spans(F.col("row.text"), F.col("spans"))
    df = _with_spans(docs, rules, index)
    return unnest_columns(
        df.withColumn("row", F.col("row").withField("text", redacted_text))
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[Detector], index: DataFrame | None
) -> DataFrame:
    queries_by_rank = {
        rank: build_trigram_query(rule.pattern) for rank, rule in enumerate(rules)
    }
    index_queries = {
        rank: query for rank, query in queries_by_rank.items() if query is not None
    }
    index = trigram_index.postings(docs) if index is None else index
    candidates = Lookup.save(trigram_index.search(index, index_queries), "text_key")

    def find_rule_spans(rank: int) -> Column:
        is_candidate = (
            F.array_contains("satisfied", rank)
            if rank in index_queries
            else F.lit(True)
        )
        spans = find_spans(F.col("text"), rules[rank], rank)
        return F.when(is_candidate, spans).otherwise(F.array())

    detected_spans = F.sort_array(F.concat(*map(find_rule_spans, queries_by_rank)))
    spans = F.transform(
        detected_spans, lambda span: with_replacement(span, F.lit(REDACTED))
    )
    df = nest_columns(
        docs, doc_id=F.col("doc_id"), text_key=trigram_index.text_key(to_valid_utf8())
    )
    df = candidates.attach(df, "satisfied", spread_by=["doc_id"], how="left")
    return df.withColumn("text", to_valid_utf8("row.text")).withColumn(
        "spans", with_pushdown_barrier(spans)
    )
