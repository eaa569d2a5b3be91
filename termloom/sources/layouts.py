"""Line formats for the text files that jobs write."""

from dataclasses import dataclass, replace
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.sources.parsing import TERM_FILE_SEPARATOR


@dataclass(frozen=True)
class LineFormat:
    """Defines how rows are serialized to text lines.

    ``template`` is a format string with SQL expressions in braces. ``order`` lists the sort
    columns, if any. ``fits`` is a SQL predicate that is true for rows that round-trip through
    the format unchanged.
    """

    template: str
    order: tuple[str, ...] = ()
    fits: str = "true"

    def line(self) -> Column:
        """Build the column expression that formats a row as a line."""
        segments = []
        for literal, expression, _, _ in Formatter().parse(self.template):
            if literal:
                segments.append(F.lit(literal))
            if expression:
                segments.append(F.expr(f"CAST({expression} AS string)"))
        return F.concat(*segments)


def _single_token_condition(*columns: str) -> str:
    return " AND ".join(rf"{column} RLIKE r'\A\S++\z'" for column in columns)


def _term_doc_format(value_template: str) -> LineFormat:
    return LineFormat(
        "{term} {doc}\t" + value_template,
        ("term", "doc"),
        _single_token_condition("term", "doc"),
    )


def _term_file_format(value_template: str) -> LineFormat:
    # The parser splits on the first separator, so the term must not contain or overlap with one.
    round_trip_condition = (
        f"instr(concat(term, '{TERM_FILE_SEPARATOR}'), '{TERM_FILE_SEPARATOR}') > length(term)"
        r" AND NOT concat(term, file_path) RLIKE r'[\t\n\r]'"
    )
    template = "{term}" + TERM_FILE_SEPARATOR + "{file_path}\t" + value_template
    return LineFormat(template, ("term", "file_path"), round_trip_condition)


_DENSE_TEMPLATE = "{array_join(CAST(weights AS array<string>), ' ')}"
_LABELLED_TEMPLATE = "{array_join(cells, ' ')}"

COUNTS = _term_doc_format("{n}.0")
FILTERED_COUNTS = _term_doc_format("{n}")
FREQUENCIES = replace(_term_doc_format("{tf}"), order=())
WEIGHTS = _term_doc_format("{weight}")
LOG_FREQUENCIES = replace(_term_file_format("{tf}"), order=())
LOG_WEIGHTS = _term_file_format("{weight}")

TOTALS = LineFormat("{term}\t{total}", ("term",), _single_token_condition("term"))
TOP_TERMS = LineFormat("{term} {total}", ("term_rank",))
CLASS_MEANS = LineFormat(
    "{term} {label}\t{score}",
    ("term", "label"),
    _single_token_condition("term", "label"),
)
CLASS_TOP_TERMS = LineFormat("{label}\t{term} {score}", ("label", "score", "term"))
CLASS_TOP_TOTALS = LineFormat("{label}\t{term} {total}", ("label", "term_rank"))

POINTS = LineFormat("{line_id},{x},{y}")
DENSE_VECTORS = LineFormat(
    "{doc} " + _DENSE_TEMPLATE, fits=_single_token_condition("doc")
)
LABELLED_VECTORS = LineFormat(
    "{doc} " + _LABELLED_TEMPLATE, fits=_single_token_condition("doc")
)
DENSE_CENTROIDS = LineFormat("{cluster_id} " + _DENSE_TEMPLATE, ("cluster_id",))
LABELLED_CENTROIDS = LineFormat("{cluster_id} " + _LABELLED_TEMPLATE)

MEMBERSHIPS = LineFormat("Cluster:  {cluster_id} | docID: {doc}")
BARE_MEMBERSHIPS = LineFormat("{cluster_id} {doc}")
CLUSTER_TERMS = LineFormat(
    "Cluster {cluster_id} top {k} terms: {array_join(terms, ' ')}", ("cluster_id",)
)
LOSSES = LineFormat("Iteration {iteration}: {loss}", ("iteration",))
