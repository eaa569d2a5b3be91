from collections import Counter

import numpy as np
import pytest

from termloom.llm.mixing import (
    Curriculum,
    assign_positions,
    assign_schedules_round_robin,
    mix,
)
from termloom.workspace.tables import create_local_df
from tests.helpers import new_session, get_executed_plan
from tests.llm.samples import documents, prose, split_words

KNOTS = (0.0, 0.25, 1.0)
CYCLE = [(6, 4, 0), (0, 0, 3), (2, 2, 2)]
SOURCES = ["Z", "a", "hot", "é", "😀", None]
ROWS = [
    (i, prose(i, 5 + i * 7 % 40), "en", "hot" if i % 2 else SOURCES[i // 2 % 6])
    for i in range(300)
]
ROWS += [
    (None, "no id here", "en", "a"),
    (300, None, "en", "a"),
    (301, " ", None, "Z"),
    ROWS[4],
]


def make_curriculum(docs_df, **overrides):
    settings = {"knots": KNOTS, "budget": 1.5, "max_epochs": 2, **overrides}
    return Curriculum(assign_schedules_round_robin(docs_df, CYCLE), **settings)


def allocate_budget_by_weight(sizes, weights, budget, limit):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = [
            source
            for source in uncapped
            if scale * weights[source] > limit * sizes[source]
        ]
        if not over_limit:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: limit * sizes[source] for source in over_limit}


@pytest.fixture(scope="module")
def placed(spark):
    docs_df = documents(spark, ROWS)
    return assign_positions(docs_df, make_curriculum(docs_df)).collect()


def test_targets_are_proportional_to_integrated_weights_up_to_epoch_limit(placed):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    weights = {
        source: np.trapezoid(CYCLE[n % 3], KNOTS) for n, source in enumerate(SOURCES)
    }
    targets = allocate_budget_by_weight(sizes, weights, 1.5 * sizes.total(), 2)
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )
    assert len(placed) == len(ROWS)
    for row in placed:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size) and row.draw == "extra"
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in placed if row.source == source) - target) <= 22
        )


def test_document_positions_match_cumulative_source_demand(placed):
    times = np.linspace(0, 1, 40001)
    cumulative_demands = {}
    for index, source in enumerate(SOURCES):
        weight = np.interp(times, KNOTS, CYCLE[index % 3])
        area = np.append(0, np.cumsum(weight[1:] + weight[:-1]))
        cumulative_demands[source] = (
            area / area[-1] * next(r.target for r in placed if r.source == source)
        )
    for source, demand in cumulative_demands.items():
        occurrences = sorted(
            (position, r.size)
            for r in placed
            if r.source == source
            for position in r.positions
        )
        positions, sizes = np.array(occurrences).T
        demand_at_positions = np.interp(
            positions, sum(cumulative_demands.values()), demand
        )
        assert demand_at_positions == pytest.approx(
            np.cumsum(sizes) - sizes / 2, abs=0.01
        )


def test_output_is_sorted_and_independent_of_partitioning(spark, placed):
    docs_df = documents(
        new_session(spark, {"spark.sql.shuffle.partitions": "37"}), ROWS[::-1]
    )
    mixed_df = mix(docs_df, make_curriculum(docs_df))
    actual = [(row.position, row.text) for row in mixed_df.collect()]
    assert [position for position, _ in actual] == sorted(
        position for position, _ in actual
    )
    assert sorted(actual) == sorted(
        (position, row.text) for row in placed for position in row.positions
    )
    assert "rangepartitioning" in get_executed_plan(
        mixed_df
    ) and "Python" not in get_executed_plan(mixed_df)


def test_position_ties_are_broken_by_source_and_epochs_are_numbered(spark):
    docs_df = documents(spark, [(1, "same size", "en", source) for source in "cab"])
    mixed_df = mix(
        docs_df,
        Curriculum(
            assign_schedules_round_robin(docs_df, [(1, 1)]), budget=2, max_epochs=2
        ),
    )
    assert [(row.position, row.source, row.epoch) for row in mixed_df.collect()] == [
        (position, source, epoch)
        for epoch, position in enumerate([3, 9])
        for source in "abc"
    ]
    assert get_executed_plan(mixed_df).split("Initial Plan")[0].count("- Exchange") == 1


def test_preserves_exact_and_partial_duplicate_rows(no_broadcast_spark):
    rows = [(1, "a b", "en")] * 50 + [
        (1, "a b", "de"),
        (1, "a b", None),
        (None, "a b", "en"),
    ]
    docs_df = documents(no_broadcast_spark, rows)
    mixed_rows = mix(docs_df, make_curriculum(docs_df, budget=2)).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows * 2)
    assert len({row.position for row in mixed_rows}) == len(mixed_rows)


def test_unscheduled_source_is_not_sampled_and_others_are_capped_at_max_epochs(spark):
    schedules_df = create_local_df(
        spark, [("a", [1.0, 1.0])], "source string, weights array<double>"
    )
    docs_df = documents(
        spark, [(1, prose(1, 50_000), "en", "a"), (2, "b c", "en", "b")]
    )
    result_df = assign_positions(
        docs_df, Curriculum(schedules_df, budget=9, max_epochs=3)
    )
    assert dict(result_df.select("doc_id", "taken").collect()) == {1: 150_000, 2: 0}


def test_empty_input_produces_empty_output(spark):
    docs_df = documents(spark, [])
    mixed_df = mix(docs_df, make_curriculum(docs_df), with_position=False)
    assert mixed_df.columns == docs_df.columns and mixed_df.isEmpty()


@pytest.mark.parametrize(
    "weights", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [[1.0, 1.0]] * 2]
)
def test_rejects_invalid_schedules(spark, weights):
    rows = [("web", schedule) for schedule in weights]
    schedules_df = create_local_df(spark, rows, "source string, weights array<double>")
    with pytest.raises(ValueError, match="needs one schedule"):
        mix(documents(spark, [(1, "a")]), Curriculum(schedules_df))
