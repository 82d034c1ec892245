"""Hierarchical language identification: predict the family, then the language within it.

Features are hashed character n-grams of length one to three. Families are learned by agglomerative clustering of
the language centroids. Each stage uses one-vs-one voting among linear support vector machines (SVMs), so the
classifier for two similar languages can focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64

from tillcast.functions.lookups import lookup
from tillcast.llm.arrays import (
    pack_binary_column,
    unpack_binary_column,
    counted,
    split_batches,
    encode_utf8,
)
from tillcast.llm.documents import texts
from tillcast.sources.scratch import materialized

UNDETERMINED = "und"

# Maximum number of training documents per language.
SAMPLE_DOCUMENTS = 1000

# The model is sent to every executor; together these limits keep it below 100 MB.
FEATURE_BITS = 15
MAX_LANGUAGES = 128

# Each sampled document also contributes an excerpt of this many words, so the classifiers learn short texts too.
_EXCERPT_WORDS = 6

_SVM_COST = 2.0
_EPOCHS = 15
_HASH_MULTIPLIER = 0x9E3779B1
_FEATURE_DTYPE = np.dtype([("index", np.uint16), ("value", np.float32)])


@dataclass(frozen=True)
class LanguageModel:
    """Learned language `families`, with one row of SVM `weights` per pair from `build_classifier_pairs`."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        """Predict a text's language from its features, with a 0 to 1 score that increases with the minimum margins."""
        if not len(features) or not self.families:
            return UNDETERMINED, 0.0
        family_idx, family_score = self._vote(features, 0, len(self.families))
        start_row = _count_pairs(len(self.families)) + sum(
            _count_pairs(len(family)) for family in self.families[:family_idx]
        )
        language_idx, language_score = self._vote(
            features, start_row, len(self.families[family_idx])
        )
        return self.families[family_idx][language_idx], family_score * language_score

    def _vote(
        self, features: np.ndarray, start_row: int, num_classes: int
    ) -> tuple[int, float]:
        """Run one-vs-one voting with the classifiers starting at `start_row`, breaking ties by total margin."""
        if num_classes == 1:
            return 0, 1.0
        decision_values = (
            self.weights[start_row : start_row + _count_pairs(num_classes)].take(
                features["index"], axis=1
            )
            @ features["value"]
        )
        margins: list[list[float]] = [[] for _ in range(num_classes)]
        for (left, right), margin in zip(
            combinations(range(num_classes), 2), decision_values.tolist()
        ):
            margins[left].append(margin)
            margins[right].append(-margin)
        best_class = max(
            range(num_classes),
            key=lambda i: (sum(margin > 0 for margin in margins[i]), sum(margins[i])),
        )
        return best_class, float(1 + np.tanh(2 * min(margins[best_class]))) / 2


def build_classifier_pairs(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """List the one-vs-one class pairs: all pairs of families, then all pairs of languages within each family."""
    language_pairs = (
        ([left], [right])
        for family in families
        for left, right in combinations(family, 2)
    )
    return [*combinations(families, 2), *language_pairs]


def fit_language_model(
    labelled_df: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `sample_documents` distinct texts per language.

    Sampling is hash-based, so training is deterministic. Rows with a null `lang` or no letters are ignored; if none
    remain, the model is empty. Classifiers are trained in parallel on the executors, each on at most twice
    `sample_documents` texts. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    text_df = texts(labelled_df, lang=col("lang").cast("string")).dropna(
        subset=["lang", "text"]
    )
    lang_counts = dict(
        text_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"one model tells at most {MAX_LANGUAGES} languages apart")
    if not lang_counts:
        return LanguageModel([], np.zeros((0, 2**FEATURE_BITS), np.float32))

    fraction = lookup(
        col("lang"),
        {lang: 1.5 * sample_documents / count for lang, count in lang_counts.items()},
    )
    candidates_df = text_df.filter(
        pmod(xxhash64("doc_id", "text"), lit(2**52)) < fraction * 2**52
    ).select("lang", "text")
    row_num = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
    sample_df = (
        candidates_df.distinct()
        .withColumn("place", row_num)
        .filter(col("place") <= sample_documents)
    )
    with materialized(
        sample_df.mapInArrow(
            _build_training_examples,
            "lang string, place int, whole boolean, features binary",
        )
    ) as examples_df:
        centroids_df = (
            examples_df.filter("whole")
            .groupBy("lang")
            .applyInArrow(_compute_centroid, "lang string, vector binary")
        )
        families = cluster_languages(
            {lang: np.frombuffer(vector) for lang, vector in centroids_df.collect()}
        )
        return LanguageModel(
            families,
            _fit_svms(examples_df, build_classifier_pairs(families), sample_documents),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text, returning `doc_id`, `lang_pred` and a `score` from 0 to 1.

    Returns `und` with score 0 if the text is null or has no letters, or if the model is empty. Exact ties are
    broken alphabetically. Duplicate rows and rows with a null `doc_id` are preserved, other columns are
    ignored, and empty input yields an empty result.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features, offsets = _extract_features(encode_utf8(batch["text"]))
            languages, scores = zip(
                *map(model.predict, np.split(features, offsets[1:-1]))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": list(languages),
                    "score": list(scores),
                }
            )

    return texts(docs).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def cluster_languages(centroids: Mapping[str, np.ndarray]) -> list[list[str]]:
    """Cluster n languages into families by average linkage, capping family size at ceil(sqrt(n))."""
    families = [[lang] for lang in sorted(centroids)]
    similarities = {
        (left, right): centroids[left] @ centroids[right]
        for left in centroids
        for right in centroids
    }

    def mean_similarity(pair: tuple[list[str], list[str]]) -> float:
        return sum(
            similarities[left, right] for left in pair[0] for right in pair[1]
        ) / (len(pair[0]) * len(pair[1]))

    max_family_size = ceil(sqrt(len(centroids)))
    while pairs := [
        pair
        for pair in combinations(families, 2)
        if len(pair[0] + pair[1]) <= max_family_size
    ]:
        left, right = max(pairs, key=mean_similarity)
        families = sorted(
            [family for family in families if family not in (left, right)]
            + [sorted(left + right)]
        )
    return families


def _count_pairs(num_classes: int) -> int:
    return num_classes * (num_classes - 1) // 2


def _extract_features(utf8_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return flat sparse features and per-text offsets. Values are square roots of relative n-gram frequencies."""
    padded = [f" {raw.decode(errors='replace').lower()}  " for raw in utf8_texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    code_points = code_points * is_letter
    row_ids = np.repeat(
        np.arange(len(utf8_texts), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )

    # Each letter yields a unigram, a bigram with the previous character, and a trigram with both neighbours.
    ngram_hashes, keys = np.uint32(1), []
    for chars in (code_points[1:-1], code_points[:-2], code_points[2:]):
        ngram_hashes = (
            (ngram_hashes ^ ngram_hashes >> 15) + chars + 1
        ) * _HASH_MULTIPLIER
        keys.append(
            (row_ids[1:-1] | ngram_hashes >> 32 - FEATURE_BITS)[is_letter[1:-1]]
        )
    unique_keys, counts = counted(np.concatenate(keys))
    row_ids = unique_keys >> FEATURE_BITS
    features = np.empty(len(unique_keys), _FEATURE_DTYPE)
    features["index"] = unique_keys & 2**FEATURE_BITS - 1
    features["value"] = np.sqrt(counts / np.bincount(row_ids, counts)[row_ids])
    return features, np.searchsorted(
        row_ids, np.arange(len(utf8_texts) + 1, dtype=np.uint32)
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        full_texts = encode_utf8(batch["text"])
        excerpts = [
            b" ".join(words[len(words) // 2 :][:_EXCERPT_WORDS])
            for words in map(bytes.split, full_texts)
        ]
        for utf8_texts in (full_texts, excerpts):
            features, offsets = _extract_features(utf8_texts)
            columns = {
                "whole": np.full(len(batch), utf8_texts is full_texts),
                "features": pack_binary_column(features, offsets),
            }
            yield pa.record_batch(
                {"lang": batch["lang"], "place": batch["place"], **columns}
            ).filter(np.diff(offsets) > 0)


def _compute_centroid(examples: pa.Table) -> pa.Table:
    features, _ = unpack_binary_column(
        examples.sort_by("place")["features"], _FEATURE_DTYPE
    )
    total = np.bincount(features["index"], features["value"], 2**FEATURE_BITS)
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "vector": [(total / np.linalg.norm(total)).tobytes()],
        }
    )


def _fit_svms(
    examples_df: DataFrame,
    class_pairs: Sequence[tuple[Sequence[str], Sequence[str]]],
    docs_per_class: int,
) -> np.ndarray:
    """Fit one SVM per class pair and return the weights. `docs_per_class` is split evenly among a class's languages."""
    assignments = [
        (classifier_id, lang, label, ceil(docs_per_class / len(class_langs)))
        for classifier_id, pair in enumerate(class_pairs)
        for class_langs, label in zip(pair, (1.0, -1.0))
        for lang in class_langs
    ]
    assignments_df = examples_df.sparkSession.createDataFrame(
        assignments, "machine int, lang string, sign double, quota int"
    )
    training_df = examples_df.join(broadcast(assignments_df), "lang").filter(
        col("place") <= col("quota")
    )
    fitted = (
        training_df.groupBy("machine")
        .applyInArrow(_fit_svm, "machine int, weights binary")
        .toArrow()
    )
    weights, _ = unpack_binary_column(fitted.sort_by("machine")["weights"], np.float32)
    return weights.reshape(len(class_pairs), 2**FEATURE_BITS)


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "place", "whole")]
    )
    features, offsets = unpack_binary_column(examples["features"], _FEATURE_DTYPE)
    labelled_vectors = zip(
        np.split(features, offsets[1:-1]), examples["sign"].to_pylist()
    )
    rows = [
        (vector["index"].astype(np.intp), vector["value"] * label)
        for vector, label in labelled_vectors
    ]
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    duals = [0.0] * len(rows)
    ridge = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = float(weights[indices] @ values) - 1 + ridge * duals[i]
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += step * values
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )
