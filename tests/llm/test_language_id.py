"""Tests for language identification, evaluated on held-out documents. The toy languages are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import col, when

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_data_folder,
    make_documents_df,
    add_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.documents import read_documents
from tillcast.llm.language_id import fit_language_model, identify_languages

# Two pairs of similar languages. The languages in each pair differ by a single syllable.
SYLLABLES = {
    "a1": "ka ki ko ta ti to ku",
    "b1": "ka ki ko ta ti to tu",
    "a2": "же жи ле ли ме ми жя",
    "b2": "же жи ле ли ме ми ля",
}


def make_language_rows(docs_per_language, first_id=0):
    rng, rows = random.Random(first_id), []
    for doc_id, lang in enumerate(list(SYLLABLES) * docs_per_language, first_id):
        words = ("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(20))
        rows.append((doc_id, " ".join(words), None, lang))
    return rows


def test_groups_similar_languages_into_families_and_distinguishes_them(spark):
    train_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                *make_language_rows(60),
                (7000, "123", None, "digits"),
                (None, None, None, "a1"),
            ],
        )
    )
    model = fit_language_model(train_df, sample_documents=30)
    assert model.families == [["a1", "b1"], ["a2", "b2"]]
    assert (
        fit_language_model(train_df.repartition(3), sample_documents=30).weights
        == model.weights
    ).all()

    test_rows = make_language_rows(25, first_id=1000)
    predictions = dict(
        identify_languages(make_documents_df(spark, test_rows), model)
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert (
        fmean(predictions[doc_id] == lang for doc_id, _, _, lang in test_rows) >= 0.98
    )

    rows = [*EDGE_CASE_ROWS, (1, "12 ² Ⅷ 🙂 _"), (2, "kata " * 50 + "лялеми " * 5000)]
    edge_case_results = identify_languages(
        add_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in edge_case_results)
        == expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in edge_case_results
    )
    assert edge_case_results[-1].lang_pred == "b2"


def test_models_with_zero_or_one_language(spark):
    docs = make_documents_df(
        spark,
        [(1, "words", None, "only"), (2, "42", None, "digits"), (3, "unlabelled")],
    )
    for train_filter, expected in (
        ("false", ("und", 0)),
        ("doc_id > 1", ("und", 0)),
        ("true", ("only", 1)),
    ):
        model = fit_language_model(docs.filter(train_filter))
        assert identify_languages(docs.filter("doc_id = 3"), model).collect() == [
            (3, *expected)
        ]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_data, tmp_path
):
    docs = read_documents(spark, small_data)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    result = queries.document_languages(spark, small_data)
    held_out = {
        row.doc_id: row.lang_pred for row in result.filter("held_out").collect()
    }
    assert set(held_out) == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        fmean(lang == true_labels[doc_id] for doc_id, lang in held_out.items()) >= 0.95
    )

    mislabeled_df = docs.withColumn(
        "lang", when(col("doc_id").isin(*held_out), "xx").otherwise(col("lang"))
    )
    rerun_result = queries.document_languages(
        spark, write_data_folder(mislabeled_df, tmp_path)
    )
    assert collect_multiset(rerun_result, *rerun_result.columns) == collect_multiset(
        result, *result.columns
    )
