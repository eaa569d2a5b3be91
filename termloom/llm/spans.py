"""Find, extract and replace text spans in time near-linear in the text length."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.expressions import bind
from termloom.llm.columns import prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

SubstringFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost non-overlapping matches of a Java regex.

    The pattern must never produce an empty match. A match rejected by ``accepts`` is dropped, and
    its text is not searched again. ``clue`` is a prefilter: texts without it are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)
    clue: str = ""


def find_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return an array of ``(start, rank, end, kind, value)``; ``rank`` breaks ties on ``start``."""

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(detector.kind).alias("kind"),
            match.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches, prefix_scan(segment_lengths, operator.add), build_span
        )
        accepted_spans = F.filter(spans, lambda span: detector.accepts(span["value"]))
        return F.when(F.exists(matches, detector.accepts), accepted_spans).otherwise(
            F.array()
        )

    detected_spans = bind(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches
    )
    return F.when(text.contains(detector.clue), detected_spans).otherwise(F.array())


def find_all_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, sorted by start and then by detector order."""
    span_arrays = (
        find_spans(text, detector, rank) for rank, detector in enumerate(detectors)
    )
    return F.sort_array(F.concat(*span_arrays))


def with_replacement(span: Column, replacement: Column) -> Column:
    """Return the span with a ``replacement`` field instead of its sensitive value."""
    metadata_fields = (
        span[name].alias(name) for name in ("start", "rank", "end", "kind")
    )
    return F.struct(*metadata_fields, replacement.alias("replacement"))


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans that are contained in an earlier span. ``spans`` must be sorted."""

    def filter_nested(sorted_spans: Column) -> Column:
        return bind(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span["end"] > max_ends[i]
            ),
        )

    return bind(spans, filter_nested)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each sorted span with its ``replacement``. Overlapping spans use the first one's."""

    def rewrite(substring: SubstringFn, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                substring(max_ends[i], span["start"]), span["replacement"]
            )
            return F.when(span["start"] >= max_ends[i], segment)

        tail = substring(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), tail)

    rewritten_text = _with_substring_fn(
        text,
        lambda substring: bind(
            _running_max_end(spans), lambda max_ends: rewrite(substring, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, rewritten_text).otherwise(text)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""
    return _with_substring_fn(
        text,
        lambda substring: F.transform(
            spans, lambda span: substring(span["start"], span["end"])
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _with_substring_fn(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a substring function that indexes UTF-32 to avoid rescanning UTF-8."""

    def apply_body(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            code_units = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # Prepend a BOM, or the decoder would strip a leading U+FEFF that belongs to the text.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), code_units), "UTF-32")

        return body(substring)

    return bind(F.encode(text, "UTF-32"), apply_body)
