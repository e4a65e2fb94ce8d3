"""Test the Jaccard join against brute-force pairwise set comparison."""

import random
from itertools import combinations

import pytest

from scorebox.llm import graph, jaccard_join, queries, steps
from scorebox.sources.scratch import create_small_df
from tests.builders import collect_sorted_rows
from tests.comparison import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    lower_words,
    generate_words,
    query_sql,
    make_documents_df_from_pairs,
    with_conflicting_columns,
)


def make_corpus() -> dict[int, str | None]:
    """Build a corpus of near duplicates (originals omitted), sliding windows, templated and tiny-vocabulary texts."""
    rng, texts = random.Random(0), []
    for cluster in range(6):
        original = generate_words(cluster, 30 + 25 * cluster)
        for _ in range(12):
            variant = replace_words(
                original,
                *rng.sample(range(len(original)), rng.randint(1, 3)),
                mark=rng.choice("xy"),
            )
            texts.append(variant[rng.randint(0, 4) :])
    texts += [
        generate_words(10, 400)[start : start + 100] for start in range(0, 150, 5)
    ]
    texts += [
        generate_words(11, 60) + generate_words(100 + seed, seed) for seed in range(20)
    ]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(60)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2, "ONE", "again " * 9]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def shingle_set(text: str | None, size: int) -> frozenset:
    words = lower_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def compute_reference_links(sets: dict[int, frozenset], percent: int) -> list[tuple]:
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= percent * union
    ]


def compute_reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("words", "percent", "tile_sets", "broadcast"),
    [(4, 85, 256, 10**6), (5, 80, 3, 0), (2, 30, 9, 0)],
)
def test_groups_match_reference_connected_components(
    spark, monkeypatch, words, percent, tile_sets, broadcast
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile_sets)
    monkeypatch.setattr(steps, "BROADCAST_VALUES", broadcast)
    sets = {doc_id: shingle_set(text, words) for doc_id, text in make_corpus().items()}
    component_ids = compute_reference_components(
        sets, compute_reference_links(sets, percent)
    )
    expected = sorted(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in sets.items()
    )
    assert (
        collect_sorted_rows(
            jaccard_join.groups(make_documents_df(spark, make_corpus()), words, percent)
        )
        == expected
    )


def test_links_include_all_similar_distinct_sets_and_each_duplicate_once(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 4)
    sets = {
        doc_id: shingle_set(text, 4) for doc_id, text in sorted(make_corpus().items())
    }
    canonical_ids = {}
    duplicate_links = [
        (canonical_ids[shingles], doc_id, 1.0)
        for doc_id, shingles in sets.items()
        if shingles and canonical_ids.setdefault(shingles, doc_id) != doc_id
    ]
    expected = compute_reference_links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 70
    )
    assert len(expected) > 300
    assert collect_sorted_rows(
        jaccard_join.links(make_documents_df(spark, make_corpus()), 4, 70)
    ) == sorted(expected + duplicate_links)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_words = generate_words(1, 23)
    long_words = generate_words(2, 40_000)
    texts = [
        short_words,
        short_words[:20],
        short_words[4:],
        long_words,
        replace_words(long_words, 39_990),
        long_words[:30_000] + generate_words(3, 10_000),
    ]
    groups_df = jaccard_join.groups(make_documents_df(spark, texts), 4, 85)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    texts = [
        replace_words(generate_words(1, 200), i % 200, mark=str(i))
        for i in range(1_500)
    ]
    assert set(
        collect_sorted_rows(
            jaccard_join.groups(make_documents_df(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert sum(candidate_counts) < 20 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_words(1, 80)
    rows = [
        (5, text),
        (5, text),
        (3, replace_words(text, 0)),
        (4, text),
        (4, "zzz"),
        (None, text),
        (8, None),
        (9, None),
    ]
    input_df = with_conflicting_columns(
        make_documents_df_from_pairs(spark, rows),
        "component_id",
        "n_shingles",
        "set_id",
        "count",
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, "mine") for doc_id in (None, 3, 4, 8, 9)
    ]


def test_empty_input_returns_no_groups(spark):
    groups_df = jaccard_join.groups(make_documents_df(spark, []))
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_connected_components_handle_stars_paths_and_duplicate_edges(spark):
    edges = (
        [(0, leaf) for leaf in range(1, 50)]
        + [(node, node + 1) for node in range(100, 160)]
        + [(70, 71), (71, 70)] * 2
    )
    actual = dict(
        collect_sorted_rows(
            graph.components(create_small_df(spark, edges, "left long, right long"))
        )
    )
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert compute_reference_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == 3


def test_near_duplicate_groups_matches_reference_sql(spark, sample):
    expected = query_sql(
        queries.NEAR_DUPLICATE_GROUPS_SQL, documents=sample / "documents.parquet"
    )
    assert_tables_equal(
        queries.near_duplicate_groups(spark, sample).toArrow(), expected
    )
