"""End-to-end tests for the corpus pipeline, using synthetic documents with one case per stage."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    write_data_folder,
    make_documents_df,
    make_random_text,
    add_conflicting_columns,
)
from tillcast.llm.queries import (
    EOS_TOKEN_ID,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)


def test_packed_sequences_reflect_every_stage(spark, tmp_path, nothing_broadcast):
    clean_texts = {
        doc_id: make_random_text(doc_id, 150, line_words=50) for doc_id in range(10)
    }
    passage = " ".join(clean_texts[3].split()[20:80])
    rows = [
        (doc_id, f"{text}\nRead more here", f"site{doc_id}")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, "too short"),
        (21, "spam and eggs " * 30),
        (22, clean_texts[1]),
        (23, f"{clean_texts[2]} and more"),
    ]
    rows += [
        (24, f"{make_random_text(24, 100)} {passage} {make_random_text(25, 100)}"),
        (25, passage),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = corpus_pipeline.run_pipeline(
        spark,
        write_data_folder(
            add_conflicting_columns(make_documents_df(spark, rows)), tmp_path
        ),
    )

    ids_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_texts = clean_texts | {
        0: rows[0][1],
        24: f"{make_random_text(24, 100)} {make_random_text(25, 100)}",
    }
    expected_texts |= {
        904: LONG_TEXT,
        905: make_random_text(905, 60),
        None: make_random_text(906, 60),
        2**62 + 1: make_random_text(907, 60),
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, EOS_TOKEN_ID]
        for doc_id, text in expected_texts.items()
    }


def test_intermediate_stages_preserve_blank_rows_and_schema(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, [(1, None), (2, ""), (3, " \n"), (None, None)])
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        result_df = stage(spark, docs, "")
        assert result_df.dtypes == docs.dtypes
        assert collect_multiset(result_df, "*") == collect_multiset(docs, "*")


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_data_folder(make_documents_df(spark, []), tmp_path)
    ).isEmpty()
