"""Mix data sources according to target weights that vary over the course of training.

Training runs from time 0 to time 1. Each source has a piecewise linear *schedule*, defined by its
weights at a few shared time points, the *knots*. The schedule's integral is the source's overall
weight, which sets its token target; its shape sets when those tokens are consumed. A source's
documents are concatenated in a seeded order, repeated for each epoch, and each document is
scheduled at the time when the source's cumulative token demand reaches the document's midpoint.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.expressions import typed_literal
from termloom.functions.text import words
from termloom.llm.columns import null_safe_group_key, unnest_columns, nest_columns
from termloom.llm.slices import SlicedGroups
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import with_running_totals
from termloom.plans.skew import count_rows_per_key
from termloom.workspace.scratch import materialize


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much to sample from each source, and when.

    ``schedules`` has one row per source: ``source``, and ``weights`` with one value per knot.
    The total token budget is ``budget`` times the corpus size. Each source is capped at
    ``max_epochs`` times its own size; any excess is redistributed to the others by weight.
    """

    schedules: DataFrame
    knots: Sequence[float] = (0.0, 1.0)
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (self.knots[0], self.knots[-1]) != (0, 1) or min(self.widths) <= 0:
            raise ValueError("knots must rise from 0 to 1")
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget can't be negative, and max_epochs must be positive"
            )

    @property
    def widths(self) -> list[float]:
        """The interval lengths between consecutive knots."""
        return [end - start for start, end in pairwise(self.knots)]


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources of ``docs``, sorted by code point, nulls last."""
    order = [F.asc_nulls_last("source")]
    sources = with_running_totals(
        docs.select("source").distinct(), order, place=F.lit(1)
    )
    choices = typed_literal(
        [list(weights) for weights in schedules], "array<array<double>>"
    )
    return sources.select(
        "source", choices[(F.col("place") - 1) % len(schedules)].alias("weights")
    )


def assign_positions(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` to every document.

    ``positions`` has one entry for each time the document is sampled: the cumulative token demand
    across all sources at its scheduled time. Documents are never split, so a source misses its
    target by at most half a document. ``size`` is a document's token count, by default its word
    count, and the ``identity`` columns are hashed to determine the seeded order.

    A null source is treated like any other. Sources without a schedule and documents of null or
    zero size are never sampled. Duplicate rows are separate documents, ordered consecutively.
    """
    positions_df = _compute_positions(
        _with_sampling_keys(docs, curriculum, size, identity), curriculum
    )
    positions_df = positions_df.withColumn("taken", F.col("size") * F.size("positions"))
    return unnest_columns(
        positions_df, "size", "source_size", "target", "taken", "positions"
    )


def mix(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    with_position: bool = True,
) -> DataFrame:
    """Return the training stream: one row per ``assign_positions`` entry, sorted by ``position``.

    ``epoch`` is the number of earlier occurrences of the document. The output is range partitioned,
    so reading the written files in name order reproduces the stream. Ties are broken by source.
    Positions are computed from sizes and hashes only, then joined back to the texts, using a
    broadcast join if the positions table is small enough.
    """
    keyed_df = _with_sampling_keys(docs, curriculum, size, identity)
    sizes = materialize(keyed_df.drop("row"), "sizes")
    exploded = F.posexplode("positions").alias("epoch", "position")
    positions = Lookup.save(
        _compute_positions(sizes, curriculum).select("content", exploded), "content"
    )
    keyed_df = keyed_df.select(
        "row", "source_key", "content", F.spark_partition_id().alias("task")
    )

    # Duplicate rows share a join key, so deduplicate them and join one copy to all their positions.
    duplicate_keys = Lookup.save(
        count_rows_per_key(sizes, "content").filter("_rows > 1"), "content"
    )
    parts = []
    if not duplicate_keys.table.isEmpty():
        deduped_df = duplicate_keys.attach(keyed_df, spread_by=["task"]).dropDuplicates(
            ["content"]
        )
        deduped_lookup = Lookup.save(deduped_df, "content")
        parts.append(
            deduped_lookup.attach(
                positions.table, "row", "source_key", spread_by=["position"]
            )
        )
        keyed_df = duplicate_keys.attach(keyed_df, spread_by=["task"], how="left_anti")
    parts.append(
        positions.attach(keyed_df, "epoch", "position", spread_by=["task"]).drop("task")
    )
    stream = reduce(DataFrame.unionByName, parts).orderBy("position", "source_key")
    return (
        unnest_columns(stream, "position", "epoch")
        if with_position
        else unnest_columns(stream)
    )


def _with_sampling_keys(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None,
    identity: Sequence[str],
) -> DataFrame:
    """Nest the documents and add keys: ``draw`` for ordering and ``content``, a 128-bit row hash."""
    size = F.size(words("text")) if size is None else size
    order_hash = F.xxhash64(F.lit(curriculum.seed), *identity)
    masked_row = F.struct("*")
    for name in identity:
        masked_row = masked_row.withField(name, F.isnull(name))
    checksum = F.xxhash64(F.to_json(masked_row), *identity)
    return nest_columns(
        docs,
        source_key=null_safe_group_key("source"),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        draw=order_hash,
        content=F.struct(order_hash.alias("draw"), checksum.alias("check")),
    )


def _compute_positions(df: DataFrame, curriculum: Curriculum) -> DataFrame:
    source_groups = SlicedGroups(df, "source_key", "size")
    demand = _compute_source_demand(source_groups.totals(), curriculum)
    knots = range(len(curriculum.knots))
    rates = [F.col("rates")[knot] for knot in knots]
    total_rates = [
        F.lit(rate) for rate in demand.agg(*map(_deterministic_sum, rates)).first()
    ]

    def midpoint(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("before") + F.col("size") / 2

    def to_position(tokens: Column) -> Column:
        return _invert_demand(tokens, rates, total_rates, curriculum.widths)

    epochs = F.sequence(F.lit(0), F.lit(math.ceil(curriculum.max_epochs) - 1))
    offsets = F.filter(
        F.transform(epochs, midpoint), lambda offset: offset <= F.col("target")
    )
    positions = F.when(F.col("size") > 0, F.transform(offsets, to_position)).otherwise(
        F.array()
    )
    return source_groups.accumulate(demand).withColumn("positions", positions)


def _compute_source_demand(sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each source's size, token target, and rate (tokens per unit time) at each knot."""
    _validate_schedules(curriculum)
    schedules = curriculum.schedules.select(
        null_safe_group_key("source").alias("source_key"), "weights"
    )
    knots = range(len(curriculum.knots))
    weights = [F.coalesce(F.col("weights")[knot], F.lit(0.0)) for knot in knots]
    sources = sizes.join(schedules, "source_key", "left").select(
        "source_key",
        "weights",
        F.col("total").alias("source_size"),
        (F.col("total") * float(curriculum.max_epochs)).alias("limit"),
        _cumulative_integrals(weights, curriculum.widths)[-1].alias("weight"),
    )
    sources = materialize(sources, "sources")
    target = F.least(
        "limit", F.col("weight") * _tokens_per_weight(sources, curriculum.budget)
    )
    scale = F.coalesce(F.try_divide(target, "weight"), F.lit(0.0))
    rates = F.array(*(weight * scale for weight in weights))
    return sources.select(
        "source_key", "source_size", target.alias("target"), rates.alias("rates")
    )


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the tokens per unit weight by water-filling, reallocating the excess of capped sources."""
    token_budget = (
        budget * sources.agg(_deterministic_sum(F.col("source_size"))).first()[0]
    )
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > F.col("limit")
        capped_tokens, uncapped_weight = sources.agg(
            _deterministic_sum(F.when(is_capped, F.col("limit"))),
            _deterministic_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (token_budget - capped_tokens) / uncapped_weight <= level
        ):
            return level
        level = (token_budget - capped_tokens) / uncapped_weight


def _invert_demand(
    tokens: Column, rates: list[Column], total_rates: list[Column], widths: list[float]
) -> Column:
    """Return the total cumulative demand at the time when one source's demand reaches ``tokens``."""
    source_cum = _cumulative_integrals(rates, widths)
    total_cum = _cumulative_integrals(total_rates, widths)
    cases = []
    for knot, width in enumerate(widths):
        remaining = tokens - source_cum[knot]
        slope = (rates[knot + 1] - rates[knot]) / width
        # Solve rate * t + slope * t^2 / 2 = remaining in a form that is stable for slopes near 0.
        rate_at_time = F.sqrt(
            F.greatest(rates[knot] ** 2 + 2 * slope * remaining, F.lit(0.0))
        )
        time = 2 * remaining / (rates[knot] + rate_at_time)
        total_slope = (total_rates[knot + 1] - total_rates[knot]) / width
        total_demand = total_cum[knot] + time * (
            total_rates[knot] + total_slope * time / 2
        )
        cases.append(F.when(tokens <= source_cum[knot + 1], total_demand))
    return F.coalesce(*cases, total_cum[-1])


def _cumulative_integrals(heights: list[Column], widths: list[float]) -> list[Column]:
    """Integrate a schedule from 0 to each knot using the trapezoidal rule."""
    areas = ((a + b) * (width / 2) for (a, b), width in zip(pairwise(heights), widths))
    return list(accumulate(areas, initial=F.lit(0.0)))


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result doesn't depend on task completion order."""
    return F.coalesce(F.sum(values.cast("decimal(38,18)")).cast("double"), F.lit(0.0))


def _validate_schedules(curriculum: Curriculum) -> None:
    n_knots = len(curriculum.knots)
    valid_weights = F.filter(
        "weights", lambda weight: (weight >= 0) & (weight < math.inf)
    )
    is_valid = F.size(valid_weights).eqNullSafe(n_knots) & F.size("weights").eqNullSafe(
        n_knots
    )
    by_source = curriculum.schedules.groupBy("source")
    validity_df = by_source.agg(
        (F.every(is_valid) & (F.count("*") == 1)).alias("is_sound")
    )
    if invalid := validity_df.filter("NOT is_sound").first():
        raise ValueError(
            f"source {invalid.source!r} needs one schedule of {n_knots} weights >= 0"
        )
