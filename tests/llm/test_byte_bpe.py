"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_data_folder,
    make_documents_df,
    make_random_text,
    add_conflicting_columns,
)
from tillcast.llm import byte_bpe, queries
from tillcast.session import changed_settings


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, tmp_path):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("aab  '’sT1٣\n\t\u00a0\x1c\x85é店🙂.=", k=200))
        for _ in range(40)
    ]
    boundary_texts = [
        "a" * length
        for length in (
            2,
            3,
            byte_bpe.MAX_FOLD_BYTES,
            byte_bpe.MAX_FOLD_BYTES + 1,
            20_000,
        )
    ]
    special_texts = [
        "it's   they'll <|endoftext|>  \n\n x",
        "\x00" * byte_bpe.MAX_FOLD_BYTES,
        make_random_text(2, 3000).replace(" ", ""),
    ]
    rows = [*enumerate(fuzz_texts + boundary_texts + special_texts), *EDGE_CASE_ROWS]
    result = queries.bpe_round_trip(
        spark,
        write_data_folder(
            add_conflicting_columns(make_documents_df(spark, rows)), tmp_path
        ),
    )

    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = Counter()
    for doc_id, text in rows:
        ids = encode(text or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text or "")
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(result, *result.columns) == expected


@pytest.mark.parametrize("common_text_bytes", [0, 4000])
def test_ties_merge_leftmost_pair_regardless_of_word_caching(
    spark, capsys, common_text_bytes
):
    merged_tokens = [b"aa", b"ab", b"aab", b"bb", b"aaaa", b"abba", b" xyz"]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + merged_tokens
        )
    }
    rng = random.Random(3)
    rows = list(
        enumerate(
            ["aaa xyz", *("".join(rng.choices("aaabb ", k=60)) for _ in range(30))]
        )
    )
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, rows),
        ranks,
        common_text_bytes=common_text_bytes,
        own_words=30,
    )
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = dict(encoded_df.collect())
    assert actual == {
        doc_id: make_tiktoken_encoding(ranks).encode_ordinary(text)
        for doc_id, text in rows
    }
    assert actual[0] == [256, ord("a"), 262]

    encoded_df.explain()
    plan = capsys.readouterr().out
    assert "aggregate(" in plan and "Exchange" not in plan and "from_json" not in plan
    assert byte_bpe.encode(make_documents_df(spark, []), ranks).isEmpty()
    assert (
        spark.range(1)
        .select(byte_bpe.decode(lit([256, None, 9999, 255]), ranks))
        .first()[0]
        == b"aa\xff"
    )


def test_rejects_ranks_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.encode(make_documents_df(spark, []), {b"a": 0})
