"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter

import pytest

from modelmill.llm import line_dedup, queries
from modelmill.llm.line_dedup import dedup_lines
from modelmill.operators import joins
from modelmill.workspace import create_local_df
from tests.llm.support import (
    collect_multiset,
    collect_by_key,
    make_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import load


def assert_deduplicated(actual: dict, texts: dict, percent: int) -> None:
    seen_word_sets = []
    assert actual.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            words = set(split_words(line))
            overlaps = (
                (len(words & seen_words), len(words) + len(seen_words))
                for seen_words in seen_word_sets
            )
            if not words or not any(
                100 * common >= percent * (total - common) for common, total in overlaps
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        assert actual[doc_id]["text"] == "\n".join(kept_lines)
        assert (actual[doc_id]["n_lines"], actual[doc_id]["n_removed_lines"]) == (
            len(lines),
            len(lines) - len(kept_lines),
        )


@pytest.mark.parametrize(
    ("percent", "counters", "broadcast_bytes"),
    [(80, 4096, 0), (50, 7, 10**6), (100, 1, 10**6)],
)
def test_removes_only_lines_similar_to_earlier_lines(
    spark, monkeypatch, percent, counters, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(percent)
    lines = [
        apply_random_edits(
            generate_text(i % 40, 1 + 4 * (i % 40)), rng.randrange(2 + i % 40), i
        )
        for i in range(600)
    ]
    lines += [generate_text(i, rng.randrange(1, 12), vocabulary=8) for i in range(200)]
    lines += ["", " ", "\t", "a common line"] * 30 + [
        "A COMMON LINE",
        "line\tcommon  a\r",
        "\U0001f600 é\x0bé",
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    deduped_df = dedup_lines(make_documents_df(spark, texts), percent / 100, counters)
    assert_deduplicated(collect_by_key(deduped_df), dict(enumerate(texts)), percent)


def test_hot_tokens_in_log_lines_are_tiled(spark, monkeypatch):
    rng = random.Random(0)
    original_in_tiles = line_dedup._in_tiles
    max_postings = []

    def spy_in_tiles(left_df, right_df, hot_tokens):
        tiled_dfs = original_in_tiles(left_df, right_df, hot_tokens)
        max_postings.append(
            [
                max(collect_multiset(df, "token").values())
                for df in (right_df, *tiled_dfs)
            ]
        )
        return tiled_dfs

    monkeypatch.setattr(line_dedup, "BLOCK_POSTINGS", 20)
    monkeypatch.setattr(line_dedup, "_in_tiles", spy_in_tiles)
    lines = [
        " ".join(f"field{field}={rng.randrange(3)}" for field in range(10))
        for _ in range(1200)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    actual = collect_by_key(
        dedup_lines(make_documents_df(spark, texts), 0.8, counters=4096)
    )
    assert_deduplicated(actual, dict(enumerate(texts)), 80)
    assert 100 < sum(row["n_removed_lines"] for row in actual.values()) < 600
    assert len(max_postings) == 2 and all(
        max(tiled_sizes) <= 40 < untiled_size
        for untiled_size, *tiled_sizes in max_postings
    )


def test_frequency_sketch_counts_every_word(spark):
    rng = random.Random(1)
    word_hashes = [
        [64 * rng.randrange(9) + int(rng.expovariate(0.3)) for _ in range(i % 30)]
        for i in range(300)
    ]
    counts = Counter(word % 64 for hashes in word_hashes for word in hashes)
    sketch = line_dedup._build_frequency_sketch(
        create_local_df(spark, zip(word_hashes), "words array<int>"), counters=64
    )
    assert spark.range(1).select(sketch).first()[0] == [
        (counts[bucket] + 1).bit_length() - 1 for bucket in range(64)
    ]


def test_hash_collisions_do_not_cause_false_matches(spark):
    token_expr = f"shiftrightunsigned(xxhash64('w' || id), {64 - line_dedup._HASH_BITS}) AS token"
    candidates = (
        spark.range(50_000).selectExpr("'w' || id AS word", token_expr).toPandas()
    )
    word_a, word_b = (
        candidates[candidates.duplicated("token", keep=False)]
        .sort_values("token")
        .word[:2]
    )
    texts = [
        word_a,
        word_b,
        f"{word_a} {word_b} c d",
        f"{word_b}  {word_a} c d e",
        f"{word_a} f g h i",
        f"{word_b} f g h i",
    ]
    actual = collect_by_key(dedup_lines(make_documents_df(spark, texts), counters=64))
    assert [actual[doc_id]["n_removed_lines"] for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        1,
        0,
        0,
    ]


def test_deduplicated_lines_query_matches_brute_force(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in load(tiny_dir, "documents").to_pylist()
    }
    assert_deduplicated(
        collect_by_key(queries.deduplicated_lines(spark, tiny_dir)), texts, 80
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    long_text = generate_text(0, 60_000, vocabulary=10**6)
    rows = [
        (None, "a b"),
        (1, "a b\nc d"),
        (1, "a b\nc d"),
        (2, None),
        (3, ""),
        (4, "e f"),
        (4, "f e"),
    ]
    df = create_local_df(
        spark,
        [*rows, (5, long_text), (6, apply_random_edits(long_text, 2000, 1))],
        "doc_id long, text string",
    )
    df = df.selectExpr("*", "7 AS _removed", "8 AS lines", "'old' AS n_lines")
    actual_df = dedup_lines(df).selectExpr(
        "doc_id", "length(text)", "n_lines", "n_removed_lines", "_removed + lines"
    )
    expected = [
        (None, 3, 1, 0),
        (2, None, 0, 0),
        (3, 0, 1, 0),
        (4, 3, 1, 0),
        (4, 0, 1, 1),
    ]
    expected += [(5, len(long_text), 1, 0), (6, 0, 1, 1)]
    assert collect_multiset(actual_df, "*") == {(*row, 15): 1 for row in expected} | {
        (1, 3, 2, 1, 15): 2
    }
    assert dedup_lines(df.limit(0)).count() == 0
