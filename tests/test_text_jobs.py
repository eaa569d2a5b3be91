"""Test the term counting and weighting jobs end to end, from text directories to output lines."""

import math
from pathlib import Path

import pytest

from termloom.jobs import corpus, frequency, loading, weighting
from termloom.operators import counting, ranking
from termloom.sources import sinks
from tests.helpers import (
    assert_rows_equal,
    count_calls,
    failing,
    read_output_lines,
    rows,
    write_file,
    write_files,
)

TEXTS = {
    "Business/001.txt": "profit profit profit market news",
    "Business/002.txt": "market market bank\nnews",
    "sport/001.txt": "goal goal goal goal news",
    "sport/002.txt": "goal team news",
    "town talk/001.txt": "news",
}


@pytest.fixture
def texts(tmp_path):
    return write_files(tmp_path / "texts", TEXTS)


@pytest.fixture
def stop_words(tmp_path):
    return write_file(tmp_path / "stop.txt", "the\ndon't\n")


def test_clean_corpus_from_class_directories(spark, tmp_path, stop_words):
    raw_texts = {
        "Pets/1.txt": "The cats don't chase the cats.",
        "Pets/2.md": "no",
        "b/1.txt": "The!",
    }
    root = write_files(tmp_path / "raw", raw_texts)
    output_dir = tmp_path / "out"
    cleaned_df = corpus.clean_corpus(
        spark, [f"{root}/Pets", f"{root}/b"], stop_words, str(output_dir)
    )
    assert_rows_equal(
        cleaned_df.drop("file_path"), [("pets", "cat dont chase cat"), ("b", "")]
    )

    rerun_df = corpus.clean_corpus(
        spark, [f"{root}/Pets"], stop_words, str(output_dir), stem=False
    )
    assert_rows_equal(rerun_df.drop("file_path"), [("pets", "cats dont chase cats")])
    assert [path.name for path in output_dir.glob("cleaned.parquet/class=*")] == [
        "class=pets"
    ]
    assert Path(root, "Pets/1.txt").read_text() == raw_texts["Pets/1.txt"]

    counts_df = frequency.count_terms(spark, str(output_dir), str(tmp_path / "counts"))
    assert ("cats", "pets.1", 2) in rows(counts_df)
    with pytest.raises(ValueError, match="overlaps"):
        corpus.clean_corpus(spark, [f"{root}/Pets"], stop_words, root)


def test_each_frequency_job_reads_upstream_output(spark, tmp_path, texts):
    frequency.count_terms(spark, texts, f"{tmp_path}/counts")
    count_lines = read_output_lines(tmp_path / "counts/lines")
    assert count_lines[:2] == ["bank business.002\t1.0", "goal sport.001\t4.0"]
    assert count_lines == sorted(count_lines) and len(count_lines) == 11
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/counts/rejects"), [("news", "town talk.001", 1)]
    )

    frequency.filter_rare_pairs(spark, f"{tmp_path}/counts", f"{tmp_path}/kept")
    assert read_output_lines(tmp_path / "kept/lines") == [
        "goal sport.001\t4",
        "profit business.001\t3",
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/kept/quarantine"), [])
    frequent_df = frequency.filter_rare_terms(
        spark, f"{tmp_path}/counts/lines", f"{tmp_path}/common"
    )
    assert {term for term, _, _ in rows(frequent_df)} == {
        "goal",
        "market",
        "news",
        "profit",
    }

    frequency.term_totals(spark, f"{tmp_path}/kept/lines", f"{tmp_path}/totals")
    assert read_output_lines(tmp_path / "totals/lines") == ["goal\t4", "profit\t3"]
    frequency.term_totals(spark, f"{tmp_path}/counts/lines", f"{tmp_path}/totals")
    frequency.top_terms(spark, f"{tmp_path}/totals/lines", f"{tmp_path}/top", k=4)
    assert read_output_lines(tmp_path / "top/lines") == [
        "goal 5",
        "news 4",
        "market 3",
        "profit 3",
    ]
    frequency.class_top_terms(
        spark, f"{tmp_path}/counts/lines", f"{tmp_path}/classes", k=1
    )
    assert read_output_lines(tmp_path / "classes/lines") == [
        "business\tmarket 3",
        "sport\tgoal 5",
    ]


def test_top_terms_preserves_terms_as_strings(spark, tmp_path):
    totals_path = write_file(
        tmp_path / "totals.txt", 'NaN 3\n007\t9000000000\n"a 3.0\nterm total\n'
    )
    frequency.top_terms(spark, totals_path, f"{tmp_path}/top")
    assert read_output_lines(tmp_path / "top/lines") == [
        "007 9000000000",
        '"a 3',
        "NaN 3",
    ]


def test_class_top_averages_deduplicates_ties_and_sorts_ascending(spark, tmp_path):
    scores = zip("abcdefg", (9, 9, 8, 7, 6, 5, 4))
    triples = "".join(
        f"{term} x.1 {mean - 1}\n{term} x.2\t{mean + 1}\n" for term, mean in scores
    )
    write_file(tmp_path / "triples/deep/part", triples)
    frequency.class_top_averages(
        spark, *(f"{tmp_path}/{name}" for name in ("triples", "means", "top"))
    )
    assert read_output_lines(tmp_path / "means/lines")[:2] == ["a x\t9.0", "b x\t9.0"]
    expected_lines = ["x\tf 5.0", "x\te 6.0", "x\td 7.0", "x\tc 8.0", "x\tb 9.0"]
    assert read_output_lines(tmp_path / "top/lines") == expected_lines

    with_ties_df = ranking.top_class_terms(
        spark.read.parquet(f"{tmp_path}/means/table")
    )
    assert [term for _, _, term, _ in rows(with_ties_df)] == list("abcde")


def test_relative_tfidf_with_fixed_document_count(spark, tmp_path, texts):
    weights_df = weighting.tfidf_relative(
        spark, texts, f"{tmp_path}/tf", f"{tmp_path}/w", n_docs=100
    )
    assert min(read_output_lines(tmp_path / "tf/lines")) == "bank business.002\t0.25"
    assert read_output_lines(tmp_path / "w/lines")[0] == "bank business.002\t0.5"
    assert_rows_equal(
        weights_df.filter("tf = 1"), [("news", "town talk.001", 1.0, math.log10(20))]
    )


def test_no_weights_are_written_if_the_first_stage_fails(spark, tmp_path, texts):
    with failing(sinks, "write_lines"):
        weighting.tfidf_relative(spark, texts, f"{tmp_path}/tf", f"{tmp_path}/weights")
    with failing(sinks, "write_lines"):
        weighting.tfidf_log(spark, f"{texts}/sport", f"{tmp_path}/log")
    assert (
        not (tmp_path / "weights").exists() and not (tmp_path / "log/weights").exists()
    )


def test_log_tfidf_second_stage_can_run_from_saved_tf_output(spark, tmp_path):
    flat_dir = write_files(
        tmp_path / "flat", {"a b.txt": "Oh, - Oh # x", "c": "x\n-\t-", "empty": ""}
    )
    weights = rows(weighting.tfidf_log(spark, flat_dir, f"{tmp_path}/out"))
    assert sorted(read_output_lines(tmp_path / "out/tf/lines")) == [
        ", -#####a b.txt\t1.0",
        "Oh#####a b.txt\t1.3010299956639813",
        "x#####a b.txt\t1.0",
        "x#####c\t1.0",
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/out/weights/rejects")
    assert_rows_equal(
        rejects_df,
        [("#", "a b.txt", 1.0, math.log10(3)), ("-\t-", "c", 1.0, math.log10(3))],
    )
    rerun_df = weighting.weigh_log_frequencies(
        spark, f"{tmp_path}/out/tf", f"{tmp_path}/out/weights"
    )
    assert rows(rerun_df) == weights


def test_resumed_pipeline_skips_completed_stages(spark, tmp_path, texts, stop_words):
    work_dir = str(tmp_path / "work")
    with failing(counting, "term_totals"):
        frequency.corpus_top_stems(spark, texts, stop_words, work_dir)
    with count_calls(counting, "term_counts") as term_counts_spy:
        frequency.corpus_top_stems(spark, texts, stop_words, work_dir)
    assert term_counts_spy.call_count == 0
    assert read_output_lines(tmp_path / "work/top/lines") == ["goal 4", "profit 3"]


def test_exported_matrices_round_trip(spark, tmp_path, texts, stop_words):
    output_dir = tmp_path / "matrix"
    matrix_df = weighting.export_dense_matrix(
        spark, texts, stop_words, str(output_dir), width=4
    )
    terms = ["bank", "goal", "market", "news"]
    assert (output_dir / "vocabulary.txt").read_text() == "bank goal market news\n"
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/dense/rejects"),
        [("town talk.001", [0.0] * 4)],
    )

    expected = [
        (doc, idx, terms[idx], weight)
        for doc, weights in rows(matrix_df)
        for idx, weight in enumerate(weights)
        if weight
    ]
    dense_df = loading.load_dense_vectors(
        spark,
        f"{output_dir}/dense/lines",
        f"{output_dir}/vocabulary.txt",
        f"{tmp_path}/dense",
    )
    labelled_df = loading.load_labelled_vectors(
        spark, f"{output_dir}/labelled/lines", f"{tmp_path}/labelled"
    )
    assert (
        rows(dense_df.drop("line_id"))
        == rows(labelled_df.drop("line_id"))
        == sorted(expected)
    )


def test_keyword_pipeline_resumes_after_failure_and_recomputes_after_success(
    spark, tmp_path, texts, stop_words
):
    def run_job():
        return rows(
            weighting.corpus_class_keywords(
                spark, texts, stop_words, f"{tmp_path}/w", k=1
            )
        )

    with failing(ranking, "class_term_average"):
        run_job()
    with count_calls(weighting, "save_idf") as save_idf_spy:
        resumed_rows = run_job()
        assert save_idf_spy.call_count == 0
        assert run_job() == resumed_rows and save_idf_spy.call_count == 1
    assert resumed_rows[0] == (
        "business",
        1,
        "profit",
        pytest.approx(0.6 * math.log10(5)),
    )
