"""Tests for sequence packing: token coverage, sequence lengths and grouping of related documents."""

from __future__ import annotations

import math
import random
import string
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_random_text,
    add_conflicting_columns,
)
from tillcast.llm import queries, tokens
from tillcast.llm.documents import read_documents
from tillcast.llm.packing import K1, B, _assign_shards, pack_documents
from tillcast.llm.tokens import TextEncoding

TOPICS = [
    "river boat fish water bridge harbor sail anchor".split(),
    "piano violin song melody concert guitar drum choir".split(),
    "bread cheese soup butter dinner kitchen salt apple".split(),
]


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, queries.EOS_TOKEN_ID] for encoding in encodings]


def get_sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 300)
    rng = random.Random(6)
    path = queries.resolve_tokenizer_path(name)
    fragments = [
        *"abΣİ'1. \n\t\u00a0\u0301\x1f店🙂",
        "'s",
        "the",
        "<|endoftext|>",
        " ",
        " ",
        ",",
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
    ]
    texts.append(
        " ".join(f"{char}e{char} A{char}. {char}" for char in map(chr, range(1, 0x600)))
    )
    encode = TextEncoding(path, queries.EOS_TOKEN_ID).encode
    for batch in (texts[:3], texts[:150], texts):
        ids, offsets = encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(path, batch)


def test_packs_each_token_exactly_once_regardless_of_partitioning(spark, path):
    rows = [
        *((doc_id, make_random_text(doc_id, 5 * doc_id)) for doc_id in range(60)),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    pieces = pack_documents(
        docs, path, queries.EOS_TOKEN_ID, sequence_tokens=500, shard_sequences=40
    ).collect()

    ids_by_row = dict(enumerate(reference_token_ids(path, [text for _, text in rows])))
    expected = Counter(
        (rows[row_idx][0], len(ids), *indexed_token)
        for row_idx, ids in ids_by_row.items()
        for indexed_token in enumerate(ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    lengths = get_sequence_lengths(pieces)
    assert all(
        length == 500 or (length < 500 and sequence_id + 1 not in lengths)
        for sequence_id, length in lengths.items()
    )
    repacked_df = pack_documents(
        docs.repartition(3),
        path,
        queries.EOS_TOKEN_ID,
        sequence_tokens=500,
        shard_sequences=40,
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_packs_seeds_with_top_unused_bm25_neighbours(spark, path):
    rng = random.Random(7)
    texts = [
        rng.choices(TOPICS[doc_id % 3], k=rng.randint(6, 14)) for doc_id in range(90)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    pieces_df = pack_documents(
        make_documents_df(spark, rows), path, queries.EOS_TOKEN_ID, sequence_tokens=50
    )
    sequences = defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        sequences[piece.sequence_id].append(piece.doc_id)

    doc_freqs = Counter(word for words in texts for word in set(words))
    avg_doc_length = np.mean([len(t) + 1 for t in texts])

    def bm25_score(seed_id, candidate_id):
        term_freqs = Counter(texts[candidate_id])
        length_norm = K1 * (1 - B + B * (len(texts[candidate_id]) + 1) / avg_doc_length)
        idf = {
            word: math.log(1 + (90.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5))
            for word in texts[seed_id]
        }
        return sum(
            weight * term_freqs[word] * (K1 + 1) / (term_freqs[word] + length_norm)
            for word, weight in idf.items()
        )

    unused_ids = set(range(90))
    for seed_id, *neighbour_ids in sequences.values():
        top_scores = sorted(
            (
                bm25_score(seed_id, candidate_id)
                for candidate_id in unused_ids - {seed_id}
            ),
            reverse=True,
        )[: len(neighbour_ids)]
        assert [
            bm25_score(seed_id, neighbour_id) for neighbour_id in neighbour_ids
        ] == pytest.approx(top_scores, rel=1e-5)
        unused_ids -= {seed_id, *neighbour_ids}
    assert (
        sum(
            len({doc_id % 3 for doc_id in doc_ids}) > 1
            for doc_ids in sequences.values()
        )
        <= 2
    )


def test_documents_sharing_rare_words_are_usually_colocated(spark, path):
    # Each synthetic document has 30 of 200 common words, plus 8 rare words shared with exactly one other document.
    rng = random.Random(8)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(200 + 8 * 150)
    ]
    common_words = words[:200]
    rare_words = words[200:]
    rows = [
        (
            doc_id,
            " ".join([*rng.sample(common_words, 30), *rare_words[doc_id % 150 :: 150]]),
        )
        for doc_id in range(300)
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows),
        path,
        queries.EOS_TOKEN_ID,
        sequence_tokens=500,
        shard_sequences=8,
    )
    shard_by_doc = {
        piece.doc_id: piece.sequence_id >> 32 for piece in pieces_df.collect()
    }
    assert len(set(shard_by_doc.values())) >= 10
    assert (
        sum(shard_by_doc[doc_id] == shard_by_doc[doc_id + 150] for doc_id in range(150))
        > 0.6 * 150
    )


def test_skewed_route_is_sharded_by_branch(spark):
    rows = [(doc_id, 10, b"", 1, doc_id // 2) for doc_id in range(400)]
    routed_df = spark.createDataFrame(
        rows, "doc_id long, doc_tokens long, ids binary, route long, branch long"
    )
    shard_by_doc = dict(
        _assign_shards(routed_df, tokens=4000, shard_tokens=400)
        .select("doc_id", "shard")
        .collect()
    )
    assert len(set(shard_by_doc.values())) > 5
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id + 1] for doc_id in range(0, 400, 2)
    )


def test_large_duplicate_group_is_spread_across_shards(spark, path):
    rows = [(doc_id, " ".join(TOPICS[0])) for doc_id in range(3000)]
    pieces_df = pack_documents(
        make_documents_df(spark, rows),
        path,
        queries.EOS_TOKEN_ID,
        sequence_tokens=90,
        shard_sequences=20,
    )
    sequences_per_shard = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_multiset(pieces_df, "sequence_id")
    )
    assert max(sequences_per_shard.values()) < 3 * 20


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(
        make_documents_df(spark, []), path, queries.EOS_TOKEN_ID
    ).isEmpty()


def test_query_checksums_each_piece_and_uses_minimum_sequence_count(
    spark, small_data, path
):
    texts = dict(read_documents(spark, small_data).select("doc_id", "text").collect())
    ids_by_doc = dict(zip(texts, reference_token_ids(path, texts.values())))
    pieces = queries.packed_pieces(spark, small_data).collect()
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    lengths = get_sequence_lengths(pieces)
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (sum(lengths.values()), len(lengths)) == (
        total_tokens,
        math.ceil(total_tokens / 4096),
    )


def test_cached_words_are_not_stored_as_python_objects(path):
    rng = random.Random(2)
    encode = TextEncoding(path, queries.EOS_TOKEN_ID).encode
    text = pa.array(
        [
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(30_000)
            )
        ]
    )
    encode(pa.array(["first words"]))
    blocks_before = sys.getallocatedblocks()
    ids, _ = encode(text)
    assert sys.getallocatedblocks() - blocks_before < 10_000
    assert (
        encode(text)[0].tolist()
        == ids.tolist()
        == reference_token_ids(path, text.to_pylist())[0]
    )
