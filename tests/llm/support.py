"""Helpers for testing with small corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from modelmill.workspace import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def make_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_local_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def collect_by_key(df, key="doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int, vocabulary: int = 3000) -> str:
    """Generate text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "ni", "pe", "dra"]

    def generate_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in str(rng.randrange(vocabulary))
        )

    stop_words = ["the", "of", "and", "to"]
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.2 else generate_word()
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    """Randomly replace, delete or insert words in a text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) or 1)
        words[index : index + rng.randrange(2)] = [f"x{rng.randrange(50)}"][
            : rng.randrange(4)
        ]
    return " ".join(words)


def brute_force_components(ids, has_edge) -> dict:
    """Return each node's degree and the smallest id in its connected component, by comparing all pairs."""
    neighbours = {
        node_id: [
            other for other in ids if other != node_id and has_edge(node_id, other)
        ]
        for node_id in ids
    }
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {
        node_id: (len(neighbours[node_id]), component_ids[node_id]) for node_id in ids
    }


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
