from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termloom.llm import recipe
from termloom.llm.tokens import ID_TYPE
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import create_local_df
from tests.llm.samples import documents, load_tokenizer, prose

CLEAN_DOCS = [
    (n, prose(n, 60 + 5 * n), "en", ("a", "b", None)[n % 3]) for n in range(30)
]
CLEAN_DOCS += [(None, prose(40, 70), None, "a"), (41, prose(41, 3000), "en", "long")]
# The password is a dummy test value.
DOC_WITH_SECRET = (50, prose(50, 80) + " password: madeup123", "en", "a")
LOW_QUALITY_DOCS = [
    (60, None, "en", "a"),
    (61, "", "en", "a"),
    (62, "buy now " * 100, "en", "b"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[3],
    (70, CLEAN_DOCS[4][1], "en", "b"),
    (71, CLEAN_DOCS[20][1] + " the end", "de", "a"),
]


def write_tables(spark, tables_dir, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(str(tables_dir / "documents.parquet"))
    labels_df = create_local_df(
        spark, [(row[0], 1) for row in rows], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(tables_dir / "labels.parquet"))
    return docs_df


def test_each_stage_output_propagates_to_next_stage(spark, tmp_path):
    stage_dfs = [
        write_tables(
            spark,
            tmp_path,
            [*CLEAN_DOCS, DOC_WITH_SECRET, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS],
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        added_columns = [("position", "double"), ("epoch", "int")] * (
            name == "best_fit_packing"
        )
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes + added_columns
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    *stage_outputs, chunks = (df.collect() for df in stage_dfs[1:])
    assert all(row.n_chars == len(row.text) for rows in stage_outputs for row in rows)
    filtered, deduplicated, redacted, mixed = (
        Counter(row[:4] for row in rows) for rows in stage_outputs
    )

    assert filtered == Counter([*CLEAN_DOCS, DOC_WITH_SECRET, *DUPLICATE_DOCS])
    assert deduplicated == Counter([*CLEAN_DOCS, DOC_WITH_SECRET])
    assert redacted == Counter(
        [*CLEAN_DOCS, (50, prose(50, 80) + " [REDACTED]", "en", "a")]
    )
    assert mixed.keys() <= redacted.keys() and set(mixed.values()) == {1, 2}

    expected = Counter()
    tokenizer = load_tokenizer("word_bpe_49k.json")
    for doc_id, text, _, _ in mixed.elements():
        ids = tokenizer.encode(text).ids + [1]
        expected.update(
            (doc_id, offset, *ids[offset : offset + 4096])
            for offset in range(0, len(ids), 4096)
        )
    actual = (
        (chunk.doc_id, chunk.start, *np.frombuffer(chunk.ids, ID_TYPE).tolist())
        for chunk in chunks
    )
    assert Counter(actual) == expected


def test_packing_preserves_curriculum_and_spaces_out_repeated_documents(spark):
    doc_counts = {"a": 450, "b": 150, "c": 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = documents(
        spark, [(n, prose(n, 150 + n % 99), "en", s) for n, s in enumerate(sources)]
    )
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs_df, ""), "mixed")
    chunks_pdf = (
        corpus_pipeline.pack_sequences(spark, mixed_df, "").drop("ids").toPandas()
    )

    max_sequence_id = chunks_pdf.sequence_id.max()
    group_keys = [
        3 * chunks_pdf.sequence_id // (max_sequence_id + 1),
        chunks_pdf.doc_id.map(sources.__getitem__),
    ]
    token_counts = chunks_pdf.groupby(group_keys).length.sum().unstack().to_numpy()
    times = np.linspace(0, 1, 3001)
    cumulative_weights = np.cumsum(
        [
            np.interp(times, recipe.SCHEDULE_KNOTS, schedule)
            for schedule in recipe.SCHEDULES
        ],
        axis=1,
    )
    tertile_bounds = np.searchsorted(
        cumulative_weights.sum(axis=0),
        np.linspace(0, cumulative_weights[:, -1].sum(), 4),
    )
    expected = np.diff(cumulative_weights[:, tertile_bounds]).T
    assert 3 * token_counts / token_counts.sum() == pytest.approx(
        3 * expected / expected.sum(), abs=0.02
    )

    sequence_by_epoch = chunks_pdf.pivot(
        index="doc_id", columns="epoch", values="sequence_id"
    ).dropna()
    assert (
        len(sequence_by_epoch) > 400
        and (sequence_by_epoch[1] - sequence_by_epoch[0]).min() > max_sequence_id / 4
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_as_documented(spark, tmp_path, name, stage):
    long_text = prose(0, 60_000)
    normal_text = prose(1, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, normal_text),
        (4, normal_text),
        (None, normal_text),
    ]
    write_tables(spark, tmp_path, [])
    docs_df = documents(spark, [(*row, None, None) for row in rows]).withColumn(
        "position", F.lit("x")
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    doc_id_counts = Counter(
        row.doc_id for row in result_df.collect() if row.asDict().get("piece", 0) == 0
    )
    if name == "mix_sources":
        assert Counter([3, 4, 4, None]) <= doc_id_counts <= Counter([3, 4, 4, None] * 2)
    elif name == "best_fit_packing":
        assert doc_id_counts == Counter(row[0] for row in rows)
    else:
        expected = {"quality_rules": [3, 4, 4, None], "near_dedup": [1, 3, 4]}
        assert doc_id_counts == Counter(expected.get(name, [row[0] for row in rows]))
        assert result_df.dtypes == docs_df.dtypes


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
