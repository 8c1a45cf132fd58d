import hashlib
import random

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from areastat.llm import byte_bpe, queries
from areastat.llm.tables import read_table
from areastat.llm.tokens import (
    WordCachingEncoder,
    serialise_ids,
    resolve_tokenizer_file,
)
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_file(queries.RANKS_FILE))


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_model_scores_pieces_by_negative_rank_and_skips_normalisation():
    model = SentencePieceProcessor(
        model_proto=byte_bpe.build_sentencepiece_model(SINGLE_BYTES | {b"ab": 256})
    )
    assert [model.get_score(rank) for rank in (0, 97, 256)] == [0, -97, -256]
    assert model.id_to_piece(256) == "\u0161\u0162" and model.unk_id() == 257
    assert model.normalize(" \u0132  \u017f") == " \u0132  \u017f"


@pytest.mark.parametrize("broken", [SINGLE_BYTES | {b"ab": 300}, {b"a": 0}])
def test_rejects_incomplete_vocabulary(broken):
    with pytest.raises(ValueError):
        byte_bpe.build_sentencepiece_model(broken)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = random.Random(1)
    symbols = [*"  \n\t'sltA.,!1é漢🙂\u00a0\u2003\x85\x1c", "'re", "\U00010940"]
    random_texts = ["".join(rng.choices(symbols, k=60)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        make_prose(500_000, seed=1),
    ]
    model = byte_bpe.build_sentencepiece_model(ranks)
    reference_encoding = make_tiktoken_encoding(ranks)
    rows = collect_sorted(
        byte_bpe.decode(byte_bpe.encode(documents(spark, texts), model), model)
    )
    for row, text in zip(rows, texts, strict=True):
        expected_ids = reference_encoding.encode_ordinary(text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (
            serialise_ids(expected_ids),
            len(expected_ids),
            (text or "").encode(),
        )


def test_ties_merge_leftmost_and_exact_vocabulary_matches_bypass_merges(spark):
    vocabulary = SINGLE_BYTES | {b"aa": 256, b"xyz": 257}
    texts = ["aaa", "xyz", "xyzz"]
    rows = collect_sorted(
        byte_bpe.encode(
            documents(spark, texts), byte_bpe.build_sentencepiece_model(vocabulary)
        )
    )
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert (
        actual
        == list(map(make_tiktoken_encoding(vocabulary).encode_ordinary, texts))
        == [[256, 97], [257], list(b"xyzz")]
    )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(serialise_ids([104, 105]),), (None,), (serialise_ids([256]),), (b"abcde",)]
    decoded = byte_bpe.decode(
        create_small_dataframe(spark, rows, "ids binary"),
        byte_bpe.build_sentencepiece_model(SINGLE_BYTES),
    )
    assert [row.decoded for row in decoded.collect()] == [b"hi", b"", None, None]


def test_handles_conflicting_columns_null_ids_and_empty_input(spark):
    model = byte_bpe.build_sentencepiece_model(SINGLE_BYTES)
    docs = with_conflicting_columns(
        documents(spark, ["hi", "hi"], [None, None]), "IDS", "n_tokens", "decoded"
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, model), model)
    assert_conflicting_columns_preserved(result)
    assert result.select("n_tokens", "decoded").collect() == [(2, b"hi")] * 2
    assert (
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), model), model).collect()
        == []
    )


def test_word_cache_eviction_does_not_change_output():
    texts = [make_prose(200, seed).encode() for seed in range(3)]
    identity_encoder = WordCachingEncoder(list, remembered_words=8)
    assert [identity_encoder([text]).to_pylist() for text in texts] == [
        [text] for text in texts
    ]


def test_round_trip_query_returns_digests_for_every_document(spark, tiny_dir, ranks):
    texts = dict(
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    reference_encoding = make_tiktoken_encoding(ranks)
    rows = queries.token_round_trip(spark, tiny_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        expected_ids = reference_encoding.encode_ordinary(texts[doc_id])
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (serialise_ids(expected_ids), texts[doc_id].encode())
        ]
        assert actual == [len(expected_ids), *digests]
