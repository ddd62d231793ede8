"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import queries, token_cache
from modelmill.llm.byte_bpe import (
    ByteBpe,
    RankQueue,
    decode_documents,
    encode_documents,
)
from modelmill.llm.token_cache import CachedEncoder
from modelmill.workspace import create_local_df
from tests.llm.support import (
    collect_multiset,
    collect_by_key,
    make_documents_df,
    generate_text,
)
from tests.support import load

TEXT_FRAGMENTS = [
    *"aZsdé字 \t\n\r\x0b\x1c\x85\xa0\u2003\u3000'.,1\U0001f600",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def cached(bpe):
    return CachedEncoder(bpe.encode)


@pytest.fixture(scope="module")
def expected(bpe):
    return make_reference_encoder(bpe)


def make_reference_encoder(bpe):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.pattern.pattern,
        mergeable_ranks=bpe.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_rank_queue_pops_lowest_rank_first_even_if_pushed_during_drain():
    queue, popped = RankQueue(1000), []
    for entry in [(999, 0), (300, 7), (300, 2), (256, 9), (255, 1)]:
        queue.push(*entry)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (300, 2):
            queue.push(300, 4)
            queue.push(0, 5)
    assert popped == [
        (255, 1),
        (256, 9),
        (300, 2),
        (0, 5),
        (300, 4),
        (300, 7),
        (999, 0),
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_splitting_texts_for_caching_preserves_tokens(cached, expected, texts):
    assert cached(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected, texts)
    )


def test_trailing_whitespace_is_encoded_independently_of_next_text(cached, expected):
    texts = ["\n\n", "a", "b\n\n", "", "c"]
    assert cached(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_cached_encoder_matches_reference_when_cache_is_full(
    bpe, expected, monkeypatch
):
    monkeypatch.setattr(token_cache, "CACHE_BYTES", 2000)
    encoder = CachedEncoder(bpe.encode)
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert encoder(pa.array([text])).to_pylist() == [expected(text)]


def test_long_and_empty_texts_round_trip(spark, bpe, expected):
    texts = [
        None,
        "",
        "a" * 30_001,
        generate_text(1, 6000).replace(" ", ""),
        " " * 999,
        generate_text(2, 50_000),
    ]
    actual = collect_by_key(
        decode_documents(encode_documents(make_documents_df(spark, texts), bpe), bpe)
    )
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id]["token_ids"] == expected(text)
            and actual[doc_id]["n_tokens"] == len(expected(text)) // 4
        )
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_supports_custom_vocabulary_and_pattern(spark):
    custom_bpe = ByteBpe.from_file(
        queries.get_tokenizer_path("byte_bpe_multi_50k.tiktoken"), pattern=r"\S+|\s+"
    )
    text = "Größe, 字 and l'été..."
    assert encode_documents(
        make_documents_df(spark, [text]), custom_bpe
    ).first().token_ids == make_reference_encoder(custom_bpe)(text)


def test_round_trip_query_hashes_match_reference(spark, tiny_dir, expected):
    actual = collect_by_key(queries.token_round_trip(spark, tiny_dir))
    for document in load(tiny_dir, "documents").to_pylist():
        row = actual[document["doc_id"]]
        assert (
            row["ids_sha256"] == hashlib.sha256(expected(document["text"])).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(document["text"].encode()).hexdigest()
        )


def test_handles_nulls_column_collisions_empty_input_and_unknown_tokens(spark, bpe):
    df = create_local_df(
        spark,
        [(None, "the", None, 5)] * 2,
        "doc_id long, text string, token_ids binary, _record int",
    )
    assert collect_multiset(
        encode_documents(df, bpe), "doc_id", "n_tokens", "_record"
    ) == {(None, 1, 5): 2}
    assert collect_multiset(decode_documents(df, bpe), "decoded") == {(b"",): 2}
    assert encode_documents(df.limit(0), bpe).count() == 0
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.decode(pa.array([b"\xff\xff\xff\x00"]))
