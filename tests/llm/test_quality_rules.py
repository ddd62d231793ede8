"""Test quality rules against reference counts computed in plain Python."""

from collections import Counter

import pytest

from modelmill.llm import queries
from modelmill.llm.quality_rules import QualityRule, apply_quality_rules
from modelmill.workspace import create_local_df
from tests.llm.support import (
    collect_multiset,
    collect_by_key,
    make_documents_df,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support import load

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text) -> tuple:
    tokens = split_words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_texts(spark):
    texts = [None, "", " \n\t\n \n\t\n", "a a a a a", "a a a a a a", "x\nx\nx \n\n\nx"]
    texts += ["\U0001f600 é\u00a0b\x1c\x0b<#>"]
    texts += [generate_text(seed, 60, vocabulary=2) for seed in range(10)] + [
        generate_text(1, 60_000) + " " + generate_text(1, 40_000)
    ]
    actual = collect_by_key(apply_quality_rules(make_documents_df(spark, texts)))
    assert [
        tuple(actual[doc_id][name] for name in COUNT_COLUMNS)
        for doc_id in range(len(texts))
    ] == list(map(counted, texts))


def test_report_matches_reference_counts_and_quality_labels(spark, data_dir):
    actual = collect_by_key(queries.quality_rule_report(spark, data_dir))
    for document in load(data_dir, "documents").to_pylist():
        row, expected = actual[document["doc_id"]], counted(document["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected
        assert row["base_failed"] == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        (label["quality"], actual[label["doc_id"]])
        for label in load(data_dir, "labels").to_pylist()
    ]
    label_matches = [
        row["kept"] == quality
        for quality, row in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)


def test_failed_rules_are_reported_by_name(spark):
    # Synthetic text, deliberately corrupted to violate each rule.
    clean_text = generate_text(0, 120)
    lines = [generate_text(seed, 12) for seed in range(10)]
    cases = {
        "n_words": "the few words",
        "repeat_word_ratio": f"{clean_text} {clean_text}",
        "mean_word_length": f"{clean_text} {'x' * 2000}",
        "symbols_per_word": clean_text.replace(" ", "# "),
        "capital_ratio": clean_text.upper(),
        "digit_ratio": clean_text.replace(" ", "123456 "),
        "stop_word_ratio": clean_text.replace(" ", "q "),
        "words_per_line": clean_text.replace(" ", "\n"),
        "duplicate_line_ratio": clean_text + "\nthe end" * 4,
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    actual = collect_by_key(
        apply_quality_rules(make_documents_df(spark, [clean_text, *cases.values()]))
    )
    assert actual[0]["kept"] and actual[0]["failed_rules"] == []
    assert all(
        name in actual[doc_id]["failed_rules"] and not actual[doc_id]["kept"]
        for doc_id, name in enumerate(cases, start=1)
    )


def test_bounds_are_inclusive_and_unknown_measures_are_rejected(spark):
    result_df = apply_quality_rules(
        make_documents_df(spark, ["a", "a b", "a b c", "a b c d"]),
        [QualityRule("n_words", 2, 3)],
    )
    assert collect_multiset(result_df.filter("kept"), "doc_id") == {(1,): 1, (2,): 1}
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(result_df, [QualityRule("beauty", 1)])


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [(None, "a b", "mine", "mine", "old")] * 2
    df = create_local_df(
        spark, rows, "doc_id long, text string, words string, c string, kept string"
    )
    result_df = apply_quality_rules(df)
    assert collect_multiset(result_df, "doc_id", "words", "c", "n_words", "kept") == {
        (None, "mine", "mine", 2, False): 2
    }
    assert apply_quality_rules(df.limit(0)).count() == 0
    assert apply_quality_rules(df, rules=[], stop_words=[]).filter("kept").count() == 2


def test_plan_has_no_python_udf_or_shuffle(spark, tiny_dir):
    plan = get_executed_plan(queries.quality_rule_report(spark, tiny_dir))
    assert "Python" not in plan and "Exchange" not in plan
