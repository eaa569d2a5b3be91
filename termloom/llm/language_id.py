"""Two-stage language identification: predict the family, then the language within it."""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.batches import apply_in_slices, iter_list_views, split_batches
from termloom.llm.columns import unnest_columns, to_valid_utf8, nest_columns
from termloom.llm.language_families import FAMILY_BY_CODE, get_language_family
from termloom.llm.language_model import (
    LanguageIdModel,
    OneVsRestClassifier,
    OneVsOneClassifier,
    fit_svm,
    extract_ngram_features,
)
from termloom.plans.bounded import collect_groups, join_groups
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group
from termloom.workspace.scratch import materialize

# Bytes of text hashed per slice; small enough for the n-grams to stay in the CPU cache.
_SLICE_BYTES = 2**15
_EXAMPLES_SCHEMA = "lang string, place int, indices array<int>, values array<float>"


def train(
    labelled_df: DataFrame,
    families: Mapping[str, str] = FAMILY_BY_CODE,
    sample_size: int = 1000,
    bits: int = 15,
    cost: float = 10.0,
    max_model_bytes: int = 256 * 2**20,
) -> LanguageIdModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    One SVM is trained per family and one per pair of languages within a family, all in parallel. A
    language missing from ``families`` is treated as its own family. Each SVM uses at most
    ``sample_size`` distinct, untruncated texts per class, sampled by hash. That quota is divided
    among the languages in the class, with at least one text each. Each SVM has 2**``bits`` weights,
    or fewer if the model would exceed ``max_model_bytes``.

    Rows with no label or no letters are ignored, and the rest are deduplicated. If no rows remain,
    the model classifies every text as undetermined.
    """
    texts = labelled_df.select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    texts = texts.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", F.xxhash64("lang", "text"))
    candidates_df = _select_sample_candidates(
        materialize(texts.select("lang", "draw").distinct(), "draws"), sample_size
    )
    sample_lookup = Lookup.save(
        top_per_group(candidates_df, ["lang"], ["draw"], sample_size, "place"), "draw"
    )

    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(
        collect_groups(sample_lookup.table.select("lang").distinct(), "languages")
    ):
        languages_by_family.setdefault(
            get_language_family(language, families), []
        ).append(language)
    svm_counts = [
        len(languages_by_family),
        *(math.comb(len(languages), 2) for languages in languages_by_family.values()),
    ]
    max_bits = (max_model_bytes // (4 * max(sum(svm_counts), 1))).bit_length() - 1
    bits = max(min(bits, max_bits), 1)

    sample_df = sample_lookup.attach(texts, "place", spread_by=["draw"]).dropDuplicates(
        ["draw"]
    )
    examples_df = sample_df.mapInArrow(
        partial(_featurize_batches, bits=bits), _EXAMPLES_SCHEMA
    )
    assignments = _iter_training_assignments(languages_by_family, sample_size)
    fitted_df = (
        join_groups(
            examples_df, "lang", assignments, "machine int, sign int, quota int"
        )
        .filter("place <= quota")
        .groupBy("machine")
        .applyInArrow(
            lambda table: _fit_classifier(table, bits, cost),
            "machine int, weights binary",
        )
    )
    weights = np.zeros((2**bits, sum(svm_counts)), np.float32)
    for svm_id, weight_bytes in fitted_df.collect():
        weights[:, svm_id] = np.frombuffer(weight_bytes, np.float32)
    family_weights, *language_weights = map(
        np.asfortranarray, np.split(weights, np.cumsum(svm_counts)[:-1], axis=1)
    )
    classifiers = dict(
        zip(
            languages_by_family,
            map(OneVsOneClassifier, languages_by_family.values(), language_weights),
        )
    )
    return LanguageIdModel(
        bits,
        OneVsRestClassifier(list(languages_by_family), family_weights),
        classifiers,
    )


def identify_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a ``score`` from 0 to 1, based only on the full ``text``.

    A text that is null or has no letters is labelled ``und`` with a score of 0. Ties go to the
    first family and language in code point order. No shuffle is needed, and identical texts get
    identical predictions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_serialize_model(model))

    @F.arrow_udf("family string, lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            partial(_predict_batch, _deserialize_model(*broadcast_model.value)),
            texts,
            _SLICE_BYTES,
        )

    predictions_df = nest_columns(docs, answer=predict(to_valid_utf8())).select(
        "row", "answer.*"
    )
    return unnest_columns(predictions_df, "family", "lang_pred", "score")


def _select_sample_candidates(hashes_df: DataFrame, sample_size: int) -> DataFrame:
    """Keep each language's ``sample_size`` smallest ``draw`` hashes, plus up to about as many more.

    Hashes are bucketed by bit length, and only the buckets needed to reach ``sample_size`` are
    kept. Ranking a language then takes one small task, regardless of its row or partition count.
    """
    unsigned_hash = F.col("draw").bitwiseXOR(F.lit(-(2**63)))
    bit_length = F.length(F.bin(unsigned_hash))
    counts_df = hashes_df.groupBy("lang", bit_length.alias("magnitude")).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("magnitude")
    ) - F.col("count")
    needed_buckets_df = counts_df.withColumn("smaller", preceding_count).filter(
        F.col("smaller") < sample_size
    )
    cutoffs = collect_groups(
        needed_buckets_df.groupBy("lang").agg(F.max("magnitude")), "languages"
    )
    with_cutoff_df = join_groups(hashes_df, "lang", cutoffs, "largest int")
    return with_cutoff_df.filter(bit_length <= F.col("largest")).drop("largest")


def _iter_training_assignments(
    languages_by_family: dict[str, list[str]], sample_size: int
) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``(lang, machine, sign, quota)``: a language's label and sample quota for each SVM."""
    all_languages = {
        language for languages in languages_by_family.values() for language in languages
    }
    class_pairs = [
        (members, sorted(all_languages.difference(members)))
        for members in languages_by_family.values()
    ]
    class_pairs += [
        ([a], [b])
        for members in languages_by_family.values()
        for a, b in combinations(members, 2)
    ]
    for svm_id, class_pair in enumerate(class_pairs):
        for sign, languages in zip((1, -1), class_pair):
            quota = max(sample_size // max(len(languages), 1), 1)
            yield from ((language, svm_id, sign, quota) for language in languages)


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_SLICE_BYTES):
        sizes, indices, values = extract_ngram_features(batch["text"].to_pylist(), bits)
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        feature_columns = {
            "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, values),
        }
        yield pa.record_batch(
            {"lang": batch["lang"], "place": batch["place"], **feature_columns}
        )


def _fit_classifier(table: pa.Table, bits: int, cost: float) -> pa.Table:
    order = pc.sort_indices(
        table, [("lang", "ascending"), ("place", "ascending")]
    ).to_numpy()
    examples = [
        example
        for batch in table.to_batches()
        for example in zip(
            iter_list_views(batch["indices"]), iter_list_views(batch["values"])
        )
    ]
    weights = fit_svm(
        [examples[i] for i in order], table["sign"].to_numpy()[order], bits, cost
    )
    return pa.table({"machine": table["machine"][:1], "weights": [weights.tobytes()]})


def _predict_batch(model: LanguageIdModel, texts: pa.Array) -> pa.StructArray:
    columns = [pa.array(column) for column in model.predict(texts.to_pylist())]
    return pa.StructArray.from_arrays(columns, ["family", "lang_pred", "score"])


def _serialize_model(model: LanguageIdModel) -> tuple:
    """Convert the model to plain data for broadcast, as executors may not have this library."""
    language_states = {
        family: vars(classifier) for family, classifier in model.within.items()
    }
    return model.bits, vars(model.families), language_states


def _deserialize_model(
    bits: int, family_state: dict, language_states: dict[str, dict]
) -> LanguageIdModel:
    classifiers = {
        family: OneVsOneClassifier(**state) for family, state in language_states.items()
    }
    return LanguageIdModel(bits, OneVsRestClassifier(**family_state), classifiers)
