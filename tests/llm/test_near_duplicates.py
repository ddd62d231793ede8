"""Test the vector and shingle similarity joins and their connected components against brute force."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import ngram_join, queries
from modelmill.llm.embedding_dedup import cluster_similar_vectors
from modelmill.llm.linking import connected_components
from modelmill.llm.ngram_join import drop_near_duplicates, join_similar_documents
from modelmill.llm.projection_forest import Forest
from modelmill.llm.shingle_sets import SizeBands
from modelmill.operators import joins
from modelmill.workspace import create_local_df
from tests.llm.support import (
    collect_multiset,
    collect_by_key,
    make_documents_df,
    apply_random_edits,
    brute_force_components,
    generate_text,
    split_words,
)
from tests.support import load

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def get_component_labels(rows: dict) -> dict:
    assert all(row["kept"] == (key == row["component_id"]) for key, row in rows.items())
    return {key: (row["n_links"], row["component_id"]) for key, row in rows.items()}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(-60, 60), 120)
    edges = {*zip(path, path[1:]), *((199, node) for node in range(100, 200))}
    edges |= {(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)}
    expected = brute_force_components(
        range(-60, 400), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert collect_multiset(components_df, "node", "root") == {
        (node, root): 1 for node, (_, root) in expected.items() if node != root
    }


@pytest.mark.parametrize("leaves_at_once", [3, 1000], ids=["many_waves", "one_wave"])
def test_vector_clusters_match_brute_force(spark, leaves_at_once):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 24))[np.r_[rng.integers(150, size=400), [0] * 200]]
    vectors = (
        (centres + rng.normal(size=centres.shape) * rng.uniform(0, 0.3, (600, 1))) * 7
    ).astype(np.float32)
    vectors[rng.integers(600, size=60)] = vectors[-1]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    clusters_df = cluster_similar_vectors(
        df, recall=0.999999, leaf_size=32, block_size=50, leaves_at_once=leaves_at_once
    )
    assert get_component_labels(
        collect_by_key(clusters_df, "vec_id")
    ) == brute_force_components(range(600), lambda a, b: is_similar[a, b])


@pytest.mark.parametrize("table_size", [10**3, 10**6, 10**8])
def test_forest_finds_pairs_at_threshold_for_any_table_size(table_size):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, 32, 2))).Q
    forest = Forest.sized_for(table_size, 0.95, recall=0.99, leaf_size=256)
    left_routes, right_routes = (
        set(zip(*forest.route(axes @ direction)))
        for direction in ([1, 0], [0.95, (1 - 0.95**2) ** 0.5])
    )
    assert len({row for row, _ in left_routes & right_routes}) >= 980


def test_embedding_groups_query_finds_injected_near_duplicates(
    spark, tiny_dir, tmp_path
):
    embeddings = np.array(load(tiny_dir, "embeddings")["embedding"].to_pylist())
    noise = (
        np.random.default_rng(0).normal(size=(200, embeddings.shape[1]))
        * np.linspace(0, 0.06, 200)[:, None]
    )
    vectors = np.concatenate([embeddings, embeddings[:200] + noise]).astype(np.float32)
    create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    actual = get_component_labels(
        collect_by_key(queries.embedding_groups(spark, str(tmp_path)), "vec_id")
    )
    assert (
        actual
        == brute_force_components(range(len(vectors)), lambda a, b: is_similar[a, b])
        and is_similar.sum() > len(vectors) + 200
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e30, 2e30]),
        (22, [1.0, 2.0, 0.0]),
    ]
    df = create_local_df(spark, [*rows, (None, [1.0, 2.0])], VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS kept"
    )
    expected = {
        (vec_id, 0, vec_id): 1 for vec_id in [*range(len(invalid_vectors)), 22, None]
    } | {(20, 2, 20): 2, (21, 2, 20): 1}
    assert (
        collect_multiset(
            cluster_similar_vectors(df), "vec_id", "n_links", "component_id"
        )
        == expected
    )
    assert cluster_similar_vectors(df.limit(0)).count() == 0


def assert_similarity_join_matches(
    actual: dict, texts: dict, width: int, percent: int
) -> None:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        } - {()}

    def is_similar(a, b) -> bool:
        return bool(shingles[a]) and 100 * len(
            shingles[a] & shingles[b]
        ) >= percent * len(shingles[a] | shingles[b])

    assert get_component_labels(actual) == brute_force_components(shingles, is_similar)
    assert {doc_id: row["n_shingles"] for doc_id, row in actual.items()} == {
        doc_id: len(shingle_set) for doc_id, shingle_set in shingles.items()
    }


@pytest.mark.parametrize(
    ("width", "percent", "broadcast_bytes"),
    [(3, 90, 1 << 20), (5, 80, 0), (1, 50, 1 << 20)],
)
def test_document_clusters_match_brute_force(
    spark, monkeypatch, width, percent, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = [
        apply_random_edits(generate_text(i % 25, 4 + 6 * (i % 25)), i % 7, i)
        for i in range(200)
    ]
    texts += [apply_random_edits(generate_text("hot", 90), i % 4, i) for i in range(90)]
    texts += [
        f"{generate_text('shared', 70)} {generate_text(f'own{i}', i)}"
        for i in range(40)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    clusters_df = join_similar_documents(
        make_documents_df(spark, texts), width, percent / 100, block_size=16
    )
    assert_similarity_join_matches(
        collect_by_key(clusters_df), dict(enumerate(texts)), width, percent
    )


def test_templated_texts_are_replicated_only_to_tiles_with_candidates(
    spark, monkeypatch
):
    rng = random.Random(1)
    tiled_row_counts = []
    original_link_in_tiles = ngram_join.link_in_tiles
    texts = [
        " ".join(
            f"{generate_text(field, 9)} value{field}_{rng.randrange(2)}"
            for field in range(40)
        )
        for _ in range(300)
    ]
    texts.append(apply_random_edits(texts[0], 1, 0))
    monkeypatch.setattr(
        ngram_join,
        "link_in_tiles",
        lambda tiles_df, match_fn: tiled_row_counts.append(tiles_df.count())
        or original_link_in_tiles(tiles_df, match_fn),
    )
    clusters_df = join_similar_documents(
        make_documents_df(spark, texts), 3, 0.9, block_size=16
    )
    assert_similarity_join_matches(
        collect_by_key(clusters_df), dict(enumerate(texts)), 3, 90
    )
    assert 2 <= tiled_row_counts[0] < len(texts)


def test_document_groups_query_matches_brute_force(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in load(tiny_dir, "documents").to_pylist()
    }
    assert_similarity_join_matches(
        collect_by_key(queries.document_groups(spark, tiny_dir)), texts, 3, 90
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(1, 3000), st.floats(0, 1), st.sampled_from(["0.3", "0.8", "0.9", "1"])
)
def test_sets_at_threshold_match_in_exactly_one_band_within_both_tolerances(
    intersection_size, left_fraction, threshold
):
    bands = SizeBands(Fraction(threshold))
    union_size = int(intersection_size / bands.threshold)
    elements = np.random.default_rng(intersection_size).integers(
        1 << 64, size=union_size, dtype=np.uint64
    )
    left_only_size = int(left_fraction * (union_size - intersection_size))
    sets = [
        np.sort(elements[: left_only_size + intersection_size]),
        np.sort(elements[left_only_size:]),
    ]
    indices = np.arange(2)
    shared_bands = set(bands.bands_of(len(sets[0]))) & set(bands.bands_of(len(sets[1])))
    (band,) = (
        band
        for band in shared_bands
        if len(bands.similar_pairs(sets, band, indices, indices)[0])
    )
    mismatches = bands.parts(sets[0], band) != bands.parts(sets[1], band)
    assert all(
        mismatches.sum() <= bands.tolerance(len(shingle_set), band) < len(mismatches)
        for shingle_set in sets
    )


def test_handles_edge_case_documents(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c"),
        (3, "c"),
        (4, None),
    ]
    df = create_local_df(
        spark,
        [*rows, (5, long_text), (6, apply_random_edits(long_text, 300, 0))],
        "doc_id long, text string",
    )
    df = df.selectExpr("*", "1 AS id", "2 AS kept", "3 AS _fate")
    expected = {
        (None, 0, None): 2,
        (1, 2, 1): 2,
        (2, 2, 1): 1,
        (2, 1, 1): 1,
        (3, 1, 1): 1,
        (4, 0, 4): 1,
    }
    actual = collect_multiset(
        join_similar_documents(df), "doc_id", "n_links", "component_id"
    )
    assert actual == expected | {(5, 1, 5): 1, (6, 1, 5): 1}
    deduped_rows = collect_multiset(drop_near_duplicates(df), "doc_id", "kept", "_fate")
    assert deduped_rows == {(None, 2, 3): 2, (1, 2, 3): 1, (4, 2, 3): 1, (5, 2, 3): 1}
    assert join_similar_documents(df.limit(0)).count() == 0
