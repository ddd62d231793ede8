"""Test that packing places each token exactly once, leaves no gaps and uses a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelmill.llm import queries
from modelmill.llm.packing import (
    assemble_sequences,
    compute_packing_layout,
    pack_documents,
)
from modelmill.llm.packing_plan import best_fit_decreasing, plan_packing
from modelmill.workspace import create_local_df
from tests.llm.support import collect_multiset, make_documents_df, generate_text
from tests.support import load


def count_sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


def count_sequences_naive(histogram, capacity) -> int:
    remaining_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_places_each_piece_exactly_once(histogram):
    placed_counts = Counter()
    for lengths, num_sequences in plan_packing(histogram, 40):
        assert 0 < sum(lengths) <= 40 and num_sequences > 0
        placed_counts.update(lengths * num_sequences)
    assert placed_counts == histogram
    assert count_sequences(best_fit_decreasing(histogram, 40)) == count_sequences_naive(
        histogram, 40
    )


def test_exact_fit_packing_outperforms_best_fit_decreasing():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert count_sequences(plan_packing(histogram, 100)) == 9 * 10**9
    assert count_sequences(best_fit_decreasing(histogram, 100)) == 11 * 10**9


def assert_packed(
    pieces: list[dict], texts: dict, tokenizer_path: str, capacity: int
) -> int:
    """Validate the packed pieces against the tokenizer output and return the number of sequences."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece["doc_id"]].append(piece)
        spans_by_sequence[piece["sequence_id"]].append(
            (piece["offset"], piece["length"])
        )
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for i, piece in enumerate(
            sorted(pieces_by_doc[doc_id], key=lambda piece: piece["piece"])
        ):
            assert (piece["piece"], piece["start"]) == (i, start) and (
                i == 0 or piece["length"] == capacity
            )
            assert piece["ids_crc32"] == zlib.crc32(
                token_ids[start : (start := start + piece["length"])]
            )
        assert start == len(token_ids)
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]]
            and min(lengths) > 0
            and sum(lengths) <= capacity
        )
    return len(spans_by_sequence)


def test_packed_pieces_query_is_near_optimal(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).toArrow().to_pylist()
    texts = {
        row["doc_id"]: row["text"] for row in load(data_dir, "documents").to_pylist()
    }
    num_sequences = assert_packed(
        pieces, texts, queries.get_tokenizer_path("byte_bpe_50k.json"), 2048
    )
    assert num_sequences <= 1.005 * sum(piece["length"] for piece in pieces) / 2048 + 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packs_and_assembles_edge_case_texts(spark, name):
    texts = [
        None,
        "",
        "a <|endoftext|> b",
        " the" * 15,
        " the" * 16,
        " the" * 31,
        "é字 \n\n x",
        generate_text(1, 3000),
    ]
    texts += ["one of many equal texts"] * 50
    pieces_df = pack_documents(
        make_documents_df(spark, texts), queries.get_tokenizer_path(name), capacity=16
    )
    rows = pieces_df.toArrow().to_pylist()
    assert_packed(rows, dict(enumerate(texts)), queries.get_tokenizer_path(name), 16)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(pieces_df).collect()
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["token_ids"])
        for row in rows
    )


def test_layout_matches_packed_pieces_and_omits_token_ids(spark):
    df = make_documents_df(
        spark, [None, "", *(generate_text(i % 20, 3 * (i % 20)) for i in range(60))]
    )
    tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k.json")
    layout_df = compute_packing_layout(df, tokenizer_path, capacity=64)
    assert collect_multiset(layout_df, *layout_df.columns) == collect_multiset(
        pack_documents(df, tokenizer_path, capacity=64), *layout_df.columns
    )
    assert "token_ids" not in spark.read.parquet(*layout_df.inputFiles()).columns
    assert compute_packing_layout(df.limit(0), tokenizer_path).count() == 0


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    df = create_local_df(
        spark,
        [(None, "the", 9), (1, "the", 9), (1, "the", 9)],
        "doc_id long, text string, length int",
    )
    tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k.json")
    pieces_df = pack_documents(df, tokenizer_path)
    assert collect_multiset(pieces_df, "doc_id", "length") == {(None, 2): 1, (1, 2): 2}
    assert collect_multiset(pieces_df, "sequence_id", "offset") == {
        (0, 0): 1,
        (0, 2): 1,
        (0, 4): 1,
    }
    assert pack_documents(df.limit(0), tokenizer_path).count() == 0
