"""Test URL rules with examples and the language models against a reference implementation. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from pathlib import Path
from statistics import NormalDist, fmean

import pytest
import xxhash

from modelmill.llm.queries import URL_RULES, url_verdicts
from modelmill.llm.url_filter import UrlRule, filter_urls, match_rules, score_urls
from modelmill.operators import joins
from modelmill.workspace import create_local_df, get_checkpoint_dir, using_settings
from tests.llm.support import collect_multiset, collect_by_key
from tests.support import load

LABELLED_URLS_SCHEMA = "url string, verdict string"


def test_parses_host_and_path_and_matches_longest_rule(spark):
    cases = {
        None: ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "http://ORG/": ("org", "/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, None),
        "http://aorg/x": ("aorg", "/x", None, None),
        "http://a.org:80/x": ("a.org:80", "/x", None, None),
        "https://É.Example.org/es/1?q=/en/#x": (
            "É.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "https://example.org/en/17#a?b": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.com/FR/1": ("example.com", "/FR/1", None, None),
        "x?u=http://b.com/de/http://c.org/\n": (
            "b.com",
            "/de/http://c.org/\n",
            "com/de/",
            "block",
        ),
        "ftp://b.com?/fr/": ("b.com", "", None, None),
    }
    actual = collect_by_key(
        match_rules(create_local_df(spark, zip(cases), "url string"), URL_RULES), "url"
    )
    assert {
        url: (row["host"], row["path"], row["rule"], row["verdict"])
        for url, row in actual.items()
    } == cases


def test_first_rule_takes_precedence_on_ties(spark):
    pages_df = create_local_df(spark, [("http://a.test/",)], "url string")
    assert (
        match_rules(pages_df, [UrlRule("block", "test"), UrlRule("allow", "test")])
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError, match="verdict"):
        match_rules(pages_df, [UrlRule("maybe", "test")])


def fit_markov_model(training: list[str], order: int) -> Callable[[str], float]:
    """Fit a Witten-Bell smoothed model on the training URLs and return its per-character log-likelihood function."""

    def get_transitions(text):
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    for context, character in (
        transition for text in training for transition in get_transitions(text)
    ):
        for start in range(order + 1):
            transition_counts[context[start:]][character] += 1

    def log_likelihood(url: str) -> float:
        total = 0.0
        for context, character in get_transitions(url):
            probability = 1 / 256
            for counts in filter(
                None,
                (transition_counts[context[start:]] for start in range(order, -1, -1)),
            ):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total / (len(url) + 1)

    return log_likelihood


def test_log_ratios_match_reference_markov_models(spark):
    allowed = ["http://news.test/a", "http://new.test/é"]
    blocked = ["http://win.test/\U0001f3b0", "http://wins.test"]
    unlabelled = [
        "",
        "zzz",
        "http://winews.test/\U0001f3b0é",
        "http://a.test/" + "win/" * 5000,
    ]
    rows = (
        [(url, "allow") for url in allowed * 3]
        + [(url, "block") for url in blocked]
        + [(url, None) for url in unlabelled]
    )
    actual = collect_by_key(
        score_urls(
            create_local_df(spark, rows, LABELLED_URLS_SCHEMA),
            order=3,
            calibration_share=0,
        ),
        "url",
    )
    assert actual.keys() == {*allowed, *blocked, *unlabelled}
    for url, row in actual.items():
        assert row["log_ratio"] == pytest.approx(
            fit_markov_model(blocked, 3)(url) - fit_markov_model(allowed, 3)(url)
        )
        assert row["block_probability"] is None


def test_verdicts_match_bayesian_calibration_on_held_out_log_ratios(spark, data_dir):
    actual = collect_by_key(url_verdicts(spark, data_dir), "page_id")
    urls = {
        row["page_id"]: row["url"] or ""
        for row in load(data_dir, "pages").select(["page_id", "url"]).to_pylist()
    }
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    url_splits = defaultdict(set)
    for page_id, url in urls.items():
        bucket = (
            int.from_bytes(xxhash.xxh64_digest(url.encode(), seed=42), signed=True)
            % 1000
        )
        url_splits[
            verdict_by_rule.get(actual[page_id]["rule"]),
            "held out" if bucket < 200 else "trained",
        ].add(url)
    allow_model, block_model = (
        fit_markov_model(url_splits[verdict, "trained"], 4)
        for verdict in ("allow", "block")
    )
    log_ratios = {url: block_model(url) - allow_model(url) for url in urls.values()}
    ratios_by_class = [
        [log_ratios[url] for url in url_splits[verdict, "held out"]]
        for verdict in ("allow", "block")
    ]
    pooled_std = (
        fmean(
            (ratio - fmean(class_ratios)) ** 2
            for class_ratios in ratios_by_class
            for ratio in class_ratios
        )
        ** 0.5
    )

    assert actual.keys() == urls.keys()
    for page_id, row in actual.items():
        ratio = log_ratios[urls[page_id]]
        weighted_likelihoods = [
            len(class_ratios) * NormalDist(fmean(class_ratios), pooled_std).pdf(ratio)
            for class_ratios in ratios_by_class
        ]
        probability = weighted_likelihoods[1] / sum(weighted_likelihoods)
        assert (row["log_ratio"], row["block_probability"]) == pytest.approx(
            (ratio, probability), abs=1e-6
        )
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if probability >= 0.9 else "allow"
        )


def test_salting_spreads_skewed_url_across_partitions_without_changing_verdicts(
    spark, monkeypatch
):
    url_expr = "IF(id % 2 = 0, concat('http://a.com/', array('de/', 'fr/', 'it/')[int(id % 3)], id), NULL)"
    pages_df = spark.range(600).selectExpr("id", f"{url_expr} AS url")
    expected = collect_multiset(filter_urls(pages_df, URL_RULES), "id", "verdict")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALT_ROWS", 30)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            filter_urls(pages_df, URL_RULES)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert Counter((row.id, row.verdict) for row in rows) == expected
    assert max(Counter(row.task for row in rows if row.url is None).values()) < 150


def test_scoring_leaves_only_its_result_in_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    scores_df = score_urls(
        create_local_df(
            spark,
            [("http://a.test", "allow"), ("http://b.test", "block")],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert {
        file.as_uri() for file in set(checkpoint_dir.rglob("part-*")) - existing_files
    } == set(scores_df.inputFiles())


def test_generalizes_from_labelled_examples_to_unseen_urls(spark):
    rng = random.Random(1)
    topics = {
        "allow": ["news", "science", "library", "garden"],
        "block": ["casino", "pills", "jackpot", "xxx"],
    }
    rows = [
        (
            f"https://{'-'.join(rng.sample(topics[verdict], 2))}.test/{rng.randrange(10**6)}",
            verdict,
        )
        for verdict in rng.choices(list(topics), k=400)
    ]
    pages_df = create_local_df(
        spark,
        [*rows[300:], ("https://casino-pills.test/ok/1", "allow")],
        "url string, truth string",
    )
    verdicts_df = filter_urls(
        pages_df,
        [UrlRule("allow", "test", "/ok/")],
        create_local_df(spark, rows[:300], LABELLED_URLS_SCHEMA),
    )
    assert collect_multiset(
        verdicts_df.selectExpr("verdict = truth AS right"), "right"
    ) == {(True,): 101}


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    rows = [
        (None, None, "old", 1, 2),
        (1, "", "old", 1, 2),
        *[(2, "http://a.com/de/", "old", 1, 2)] * 2,
    ]
    pages_df = create_local_df(
        spark, rows, "page_id long, url string, verdict string, _url int, gram int"
    )
    expected = {
        (None, None, "allow", 1, 2): 1,
        (1, "", "allow", 1, 2): 1,
        (2, "http://a.com/de/", "block", 1, 2): 2,
    }
    assert (
        collect_multiset(filter_urls(pages_df, URL_RULES), *pages_df.columns)
        == expected
    )
    assert filter_urls(pages_df.limit(0), []).count() == 0
