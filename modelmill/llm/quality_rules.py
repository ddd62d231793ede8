"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.sql import literal, quoted
from modelmill.llm.expressions import let, expand_struct, split_on_whitespace

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was with as on be by at this are from".split(),
    *"der die das und den von zu mit sich des auf für ist im dem nicht ein eine".split(),
    *"le la les de et un une du en que qui dans pour est par sur avec".split(),
    *"el y los las del se por con una su para no al lo es".split(),
)

# What a rule can test, in terms of the counts ``c``. A ratio without a denominator is null and breaks no rule.
METRIC_EXPRESSIONS = {
    "n_words": "c.n_words",
    "mean_word_length": "try_divide(c.word_chars, c.n_words)",
    "symbols_per_word": "try_divide(c.n_symbols, c.n_words)",
    "capital_ratio": "try_divide(c.n_capitals, c.word_chars)",
    "digit_ratio": "try_divide(c.n_digits, c.word_chars)",
    "stop_word_ratio": "try_divide(c.n_stop_words, c.n_words)",
    "repeat_word_ratio": "try_divide(c.n_repeat_words, c.n_words)",
    "words_per_line": "try_divide(c.n_words, c.n_lines)",
    "duplicate_line_ratio": "try_divide(c.n_dup_lines, c.n_lines)",
    "bullet_line_ratio": "try_divide(c.n_bullet_lines, c.n_lines)",
    "ellipsis_line_ratio": "try_divide(c.n_ellipsis_lines, c.n_lines)",
}


class QualityRule(NamedTuple):
    """A measure must lie between two bounds, both allowed, in every text of at least ``from_words`` words."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("n_words", at_least=10),
    QualityRule("repeat_word_ratio", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", at_least=2, at_most=12),
    QualityRule("symbols_per_word", at_most=0.25),
    QualityRule("capital_ratio", at_most=0.4),
    QualityRule("digit_ratio", at_most=0.4),
    QualityRule("stop_word_ratio", at_least=0.03, from_words=50),
    QualityRule("words_per_line", at_least=3),
    QualityRule("duplicate_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", at_most=0.5, from_words=50),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Measure every whole text and judge it by a table of rules. Nothing is shuffled.

    Adds the counts n_words, word_chars, n_symbols, n_capitals, n_digits, n_stop_words, n_repeat_words (words inside
    five-word windows that occur twice or more), n_lines (lines with a word), n_dup_lines (those equal to an earlier
    one), n_bullet_lines and n_ellipsis_lines; then ``failed_rules``, the measures that are out of bounds, and ``kept``.

    A null text is an empty one: all its counts are 0. Time grows as n log n with a text's length. Each row is judged
    alone, so repeated rows get equal results and an empty table stays empty. Other columns pass through, whatever
    they hold, unless they have the name of an added one, which replaces them.
    """
    if unknown := {rule.measure for rule in rules} - METRIC_EXPRESSIONS.keys():
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(METRIC_EXPRESSIONS)}"
        )
    counts = _count_exprs(stop_words)
    failures = ", ".join(
        f"IF({_violation_expr(rule)}, {literal(rule.measure)}, NULL)" for rule in rules
    )
    fields = ", ".join(f"c.{name} AS {name}" for name in counts)
    result = f"struct({fields}, failed AS failed_rules, size(failed) = 0 AS kept)"
    bindings = {
        "body": f"coalesce({quoted(text)}, '')",
        "words": split_on_whitespace("body"),
        "lines": r"filter(split(body, '\n'), line -> line RLIKE '\\S')",
        "c": f"struct({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})",
        "failed": f"array_compact(cast(array({failures}) AS array<string>))",
    }
    for name, value in reversed(bindings.items()):
        result = let(name, value, result)
    return expand_struct(documents, F.expr(result))


def _violation_expr(rule: QualityRule) -> str:
    value = METRIC_EXPRESSIONS[rule.measure]
    outside = f"{value} < {literal(rule.at_least)} OR {value} > {literal(rule.at_most)}"
    return f"c.n_words >= {rule.from_words} AND ({outside})"


def _count_exprs(stop_words: Sequence[str]) -> dict[str, str]:
    """The counts of a text ``body`` with its ``words`` and ``lines``."""

    def lines_like(pattern: str) -> str:
        return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"

    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    return {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(body, {literal(f'[{SYMBOLS}]')})",
        "n_capitals": f"regexp_count(body, {literal(r'\p{Lu}')})",
        "n_digits": "regexp_count(body, '[0-9]')",
        "n_stop_words": f"size(filter(words, word -> word IN ({', '.join(map(literal, spellings or ['']))})))",
        "n_repeat_words": _repeated_word_count_expr(),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": lines_like(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }


def _repeated_word_count_expr() -> str:
    """How many ``words`` are covered by windows that occur more than once.

    Hashes prove that most texts have none. In the others, sorting the windows brings equal ones side by side.
    """
    starts = f"sequence(1, size(words) - {REPEAT_WINDOW - 1})"
    phrase = f"array_join(slice(words, start, {REPEAT_WINDOW}), ' ')"
    distinct_hashes = (
        f"size(array_distinct(transform({starts}, start -> xxhash64({phrase}))))"
    )
    in_order = f"sort_array(transform({starts}, start -> struct({phrase} AS phrase, start AS start)))"
    has_twin = "entry.phrase IN (get(phrases, place - 1).phrase, get(phrases, place + 1).phrase)"
    repeated = let(
        "phrases",
        in_order,
        f"sort_array(filter(phrases, (entry, place) -> {has_twin}).start)",
    )
    newly_covered = f"transform(repeated, (start, place) -> least({REPEAT_WINDOW}, start - get(repeated, place - 1)))"
    covered = let(
        "repeated",
        repeated,
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
    )
    return f"""
        CASE WHEN size(words) <= {REPEAT_WINDOW} THEN 0
             WHEN {distinct_hashes} = size(words) - {REPEAT_WINDOW - 1} THEN 0
             ELSE {covered} END"""
