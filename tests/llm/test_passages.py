"""Test compact windows against a recursive Cartesian tree, and passage removal against brute-force n-gram hashing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebox.llm import lots, passage_matching, passages, queries, steps
from scorebox.llm.compact_windows import Intervals, compact_windows
from scorebox.llm.passage_matching import PassageSearch
from scorebox.llm.ragged import lengths_to_bounds
from scorebox.llm.text import mix64
from scorebox.sources.scratch import create_small_df
from tests.builders import read_table, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    lower_words,
    generate_words,
    make_documents_df_from_pairs,
    with_conflicting_columns,
    words_of,
)


def build_tree_nodes(
    hashes: list[int], left: int, right: int, width: int
) -> list[tuple]:
    if right - left + 1 < width:
        return []
    root = min(range(left, right + 1), key=hashes.__getitem__)
    subtrees = build_tree_nodes(hashes, left, root - 1, width), build_tree_nodes(
        hashes, root + 1, right, width
    )
    return [*subtrees[0], (left, root, right), *subtrees[1]]


def find_exact_duplicate_positions(
    texts: dict[int, str], ngram_size: int
) -> dict[int, set[int]]:
    """Return each document's word positions covered by an n-gram that also occurs in a document with a lower ID."""
    first_doc_by_hash = {}
    duplicate_positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = lower_words(texts[doc_id])
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + ngram_size))
    return duplicate_positions


def find_near_duplicate_positions(texts: list[list[str]]) -> dict[int, set[int]]:
    """Return the word positions to remove at an 80% similarity threshold.

    Compares each text with every earlier text at every offset that aligns a shingle.
    """
    shingles = [
        list(zip(*(words[offset:] for offset in range(5)), strict=False))
        for words in texts
    ]
    postings = {}
    duplicate_positions = {doc_id: set() for doc_id in range(len(texts))}
    for doc_id, doc_shingles in enumerate(shingles):
        alignments = {}
        for pos, shingle in enumerate(doc_shingles):
            for source_id, source_pos in postings.get(shingle, []):
                alignments.setdefault((source_id, source_pos - pos), []).append(pos)
        for matched_positions in alignments.values():
            windows = (
                [pos for pos in matched_positions if start <= pos < start + 46]
                for start in range(len(doc_shingles) - 45)
            )
            similar_windows = (
                window
                for window in windows
                if 100 * len(window) >= 80 * (92 - len(window))
            )
            covered = {
                pos
                for window in similar_windows
                for pos in range(window[0], window[-1] + 1)
            }
            for start in covered:
                if covered.issuperset(range(start, start + 46)):
                    duplicate_positions[doc_id].update(range(start, start + 50))
        for pos, shingle in enumerate(doc_shingles):
            postings.setdefault(shingle, []).append((doc_id, pos))
    return duplicate_positions


def make_minhash_collisions(words: list[str]) -> list[list[str]]:
    """Build synthetic texts that share MinHash values with `words` but are not similar to it."""
    return [words[start : start + 5] * 12 for start in range(len(words) - 4)] + [
        words[start : start + 6] * 10 for start in range(len(words) - 5)
    ]


def make_tile(
    texts: list[list[int]], positions: list[int], search: PassageSearch
) -> pa.RecordBatch:
    """Build a single-row batch with one context per token list, used as both `probes` and `holders`."""
    contexts = []
    for doc_id, (tokens, pos) in enumerate(zip(texts, positions, strict=True)):
        offset = max(pos - 2 * search.width + 1, 0)
        context_tokens = np.array(tokens[offset : pos + 2 * search.width], np.int32)
        contexts.append(
            dict(
                doc_id=doc_id,
                position=pos,
                offset=offset,
                tokens=context_tokens,
                first=0,
                last=10_000,
            )
        )
    return pa.record_batch({"probes": [contexts], "holders": [contexts]})


def assert_shared_keys_are_counted(
    spark, keys_by_doc: list[list[int]], n_lots: int
) -> None:
    input_dtype = np.dtype([("key", "i8")])
    totals_dtype = np.dtype([("key", "i8"), ("holders", "i8")])
    spec = lots.AggregationSpec(
        input_dtype,
        totals_dtype,
        lambda *_: {"holders": 1},
        lambda totals: totals["holders"] > 1,
        lambda ids, _, totals: (ids, totals),
    )
    rows = [
        (doc_id, lots.to_records(input_dtype, key=doc_keys).tobytes())
        for doc_id, doc_keys in enumerate(keys_by_doc)
    ]
    key_counts = Counter(key for doc_keys in keys_by_doc for key in doc_keys)
    shared_key_counts = (
        [(key, key_counts[key]) for key in doc_keys if key_counts[key] > 1]
        for doc_keys in keys_by_doc
    )
    expected = [
        (doc_id, totals) for doc_id, totals in enumerate(shared_key_counts) if totals
    ]
    actual = lots.with_key_totals(
        create_small_df(spark, rows, lots.PACKED_SCHEMA), spec, n_lots
    ).collect()
    assert (
        sorted(
            (doc_id, np.frombuffer(records, totals_dtype).tolist())
            for doc_id, records in actual
        )
        == expected
    )


def get_removed_positions(row) -> set[int]:
    return {
        pos
        for passage in row.passages
        for pos in range(passage.first_word, passage.end_word)
    }


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
@settings(deadline=None, database=None)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(texts, width):
    tokens = np.array([token for text in texts for token in text], np.uint64)
    actual = compact_windows(
        tokens, lengths_to_bounds([len(text) for text in texts]), width, seed=3
    )
    expected = []
    for doc_index, text in enumerate(texts):
        hashes = mix64(np.array(text, np.uint64) + np.uint64(3)).tolist()
        expected += [
            (doc_index, hashes[node[1]], *node)
            for node in build_tree_nodes(hashes, 0, len(text) - 1, width)
        ]
    assert list(zip(*(column.tolist() for column in actual), strict=True)) == expected


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(0, 6)), max_size=14
    ),
    st.integers(1, 4),
)
@settings(deadline=None, database=None)
def test_interval_join_finds_positions_meeting_min_coverage(intervals, min_coverage):
    group_ids, starts, spans = np.array(intervals, np.int64).reshape(-1, 3).T
    coverage = Counter(
        (group_id, start + offset)
        for group_id, start, span in intervals
        for offset in range(span + 1)
    )
    covered_intervals = zip(
        *Intervals(group_ids, starts, starts + spans).covered(min_coverage), strict=True
    )
    actual = [
        (group_id, pos)
        for group_id, start, last in covered_intervals
        for pos in range(start, last + 1)
    ]
    assert actual == sorted(
        location for location in coverage if coverage[location] >= min_coverage
    )


def test_windows_are_packed_into_one_row_per_document():
    texts = [" ".join(generate_words(seed, 2_000)) for seed in range(3)]
    windows = PassageSearch().windows(
        pa.record_batch({"doc_id": [7, 5, 6, 8], "text": [*texts, "too short"]})
    )
    assert pa.record_batch(windows)["doc_id"].to_pylist() == [7, 5, 6]


@pytest.mark.parametrize("n_lots", [1, 7, 300])
def test_key_totals_are_global_regardless_of_partitioning(spark, n_lots):
    rng, postings = random.Random(0), {}
    keys_by_doc = {
        doc_id: [-(2**63), *(rng.randrange(-200, 200) for _ in range(9)), -(2**63)]
        for doc_id in range(-20, 20)
    }
    input_dtype = np.dtype([("key", "i8"), ("position", "i4")])
    totals_dtype = np.dtype(
        [
            (name, "i8")
            for name in ("key", "holders", "source_id", "source_position", "last_id")
        ]
    )
    spec = lots.AggregationSpec(
        input_dtype,
        totals_dtype,
        lambda ids, records: dict(
            holders=1, source_id=ids, source_position=records["position"], last_id=ids
        ),
        lambda totals: totals["holders"] > 1,
        lambda ids, _, totals: (ids, totals),
    )
    rows = []
    for doc_id, doc_keys in keys_by_doc.items():
        rows.append(
            (
                doc_id,
                lots.to_records(
                    input_dtype, key=doc_keys, position=range(len(doc_keys))
                ).tobytes(),
            )
        )
        for position, key in enumerate(doc_keys):
            postings.setdefault(key, []).append((doc_id, position))
    totals = {
        key: (key, len(occurrences), *min(occurrences), max(occurrences)[0])
        for key, occurrences in postings.items()
        if len(occurrences) > 1
    }
    actual = lots.with_key_totals(
        create_small_df(spark, rows, lots.PACKED_SCHEMA), spec, n_lots
    ).collect()
    expected = [
        (doc_id, [totals[key] for key in doc_keys if key in totals])
        for doc_id, doc_keys in keys_by_doc.items()
    ]
    assert (
        sorted(
            (doc_id, np.frombuffer(records, totals_dtype).tolist())
            for doc_id, records in actual
        )
        == expected
    )


def test_block_count_is_not_quadratic_in_partition_count(spark, block_counts):
    rng, n_lots = random.Random(0), 400
    assert_shared_keys_are_counted(
        spark, [rng.sample(range(-50_000, 50_000), 200) for _ in range(800)], n_lots
    )
    assert max(block_counts) <= 20 * n_lots


@pytest.mark.parametrize("n_lots", [3, 4, 9, 10, 29])
def test_key_totals_are_complete_for_any_number_of_shuffle_stages(
    spark, monkeypatch, n_lots
):
    monkeypatch.setattr(lots, "MAX_FAN_OUT", 3)
    rng = random.Random(0)
    key_pool = [rng.randrange(-(2**63), 2**63) for _ in range(150)]
    keys_by_doc = [[key_pool[0], *rng.choices(key_pool, k=3)] for _ in range(30)] + [
        [unique_key] for unique_key in range(60)
    ]
    assert_shared_keys_are_counted(spark, keys_by_doc, n_lots)


def test_removes_only_exact_and_near_duplicate_passages(spark):
    shared = generate_words(0, 120)
    variants = {
        1: shared[:50],
        2: shared[:49],
        3: [word.upper() for word in shared],
        4: replace_words(shared, 30, 85),
        5: [*shared[:40], "inserted", *shared[40:80], *shared[81:]],
        6: replace_words(shared, *range(0, 120, 12)),
        7: generate_words(70, 60) * 3,
    }
    texts = {0: shared} | {
        doc_id: generate_words(doc_id, 20) + variant + generate_words(10 + doc_id, 20)
        for doc_id, variant in variants.items()
    }
    actual = {
        row.doc_id: row
        for row in passages.remove_repeats(make_documents_df(spark, texts)).collect()
    }
    for doc_id in (0, 2, 6, 7):
        assert actual[doc_id][1:] == (" ".join(texts[doc_id]), [], 0)
    for doc_id in (1, 3, 4, 5):
        remaining_text = " ".join(
            generate_words(doc_id, 20) + generate_words(10 + doc_id, 20)
        )
        n_removed = len(variants[doc_id])
        assert actual[doc_id][1:] == (
            remaining_text,
            [(20, 20 + n_removed, 0)],
            n_removed,
        )


def test_finds_exact_duplicate_despite_minhash_collisions(spark):
    shared = generate_words(0, 55)
    colliding_texts = [shared[start : start + 6] * 10 for start in range(50)]
    duplicates_df = passages.find_repeats(
        make_documents_df(
            spark,
            [
                *colliding_texts,
                generate_words(1, 9) + shared,
                shared + generate_words(2, 9),
            ],
        )
    )
    assert collect_sorted_rows(duplicates_df) == [(51, [(0, 55, 50)])]


def test_finds_near_duplicate_despite_minhash_collisions(spark):
    shared = generate_words(0, 55)
    colliding_texts = [shared[start : start + 6] * 10 for start in range(50)]
    duplicates_df = passages.find_repeats(
        make_documents_df(
            spark,
            [
                *colliding_texts,
                generate_words(1, 9) + shared,
                replace_words(shared, 27) + generate_words(2, 9),
            ],
        )
    )
    assert collect_sorted_rows(duplicates_df) == [(51, [(0, 55, 50)])]


def test_near_duplicates_match_brute_force_despite_collisions_and_earlier_variants(
    spark,
):
    texts = []
    for seed in range(40):
        shared = generate_words(seed, 70 + seed)
        texts += [
            *make_minhash_collisions(shared),
            replace_words(shared, *range(0, len(shared), 19)),
            generate_words(100 + seed, 30) + shared[:47],
        ]
        texts += [
            generate_words(200 + seed, seed) + shared,
            replace_words(shared, 15 + seed) + generate_words(300 + seed, seed),
        ]
    expected = {
        doc_id: positions
        for doc_id, positions in find_near_duplicate_positions(texts).items()
        if positions
    }
    actual = {
        row.doc_id: get_removed_positions(row)
        for row in passages.find_repeats(make_documents_df(spark, texts)).collect()
    }
    assert len(expected) >= 40
    assert actual == expected


def test_finds_matching_source_in_any_tile(spark, monkeypatch):
    monkeypatch.setattr(passages, "PLACES_PER_TILE", 3)
    shared = generate_words(0, 55)
    fragments = [
        shared[start : start + 30] + generate_words(start + 1, 25)
        for start in range(26)
    ]
    earlier_texts = [*fragments, *fragments, *make_minhash_collisions(shared)]
    variants = [
        replace_words(shared, 27),
        [*shared[:15], "inserted", *shared[15:]],
        shared[:38] + shared[39:],
    ]
    duplicates_df = passages.find_repeats(
        make_documents_df(spark, [*earlier_texts, shared, *variants])
    )
    expected_exact = [(len(fragments) + i, [(0, 55, i)]) for i in range(len(fragments))]
    expected_near = [
        (len(earlier_texts) + i, [(0, len(variant), len(earlier_texts))])
        for i, variant in enumerate(variants, 1)
    ]
    assert collect_sorted_rows(duplicates_df) == expected_exact + expected_near


def test_texts_sharing_only_a_short_repeated_phrase_skip_pairwise_verification(
    monkeypatch,
):
    rng = random.Random(0)
    search = PassageSearch()
    verified_probes = []
    phrase = rng.sample(range(2**31), 4)
    original_verify = PassageSearch._similar_contexts
    texts = [
        rng.sample(range(2**31), 60)
        + phrase * (4 + n % 5)
        + rng.sample(range(2**31), 60)
        for n in range(200)
    ]

    def verify_spy(self, probes, probe_indices, sources, source_indices):
        verified_probes.extend(probe_indices)
        return original_verify(self, probes, probe_indices, sources, source_indices)

    monkeypatch.setattr(PassageSearch, "_similar_contexts", verify_spy)
    match_batches = list(
        search.matches(make_tile([*texts, texts[150]], [64] * 201, search))
    )
    assert [
        pair
        for batch in match_batches
        for pair in zip(batch["doc_id"], batch["source_id"], strict=True)
    ] == [(200, 150)]
    assert len(verified_probes) < len(texts)


@pytest.mark.parametrize(
    "search", [PassageSearch(), PassageSearch(12, 2, 100), PassageSearch(9, 3, 50)]
)
@pytest.mark.parametrize("period", [1, 3, 7, 200])
def test_candidate_pruning_has_no_false_negatives(search, period):
    rng, texts = random.Random(period), []
    base = (rng.sample(range(-(2**31), 2**31), period) * 200)[: 4 * search.width]
    for _ in range(80):
        text = base[: rng.randrange(2 * search.width, len(base))]
        for pos in rng.choices(range(len(text)), k=rng.randrange(7)):
            text[pos : pos + rng.randrange(2)] = rng.choices(
                [0, rng.randrange(2**31), *base[:2]], k=rng.randrange(3)
            )
        texts.append(text)
    tile = make_tile(texts, [search.width - rng.randrange(3) for _ in texts], search)
    contexts, (probe_indices, source_indices) = passage_matching._unpack_contexts(
        tile["probes"]
    ), np.tril_indices(len(texts), -1)
    accepted = search._similar_contexts(
        contexts, probe_indices, contexts, source_indices
    ).group
    candidate_pairs = {
        pair
        for batch in search._candidates(contexts, contexts)
        for pair in zip(*batch, strict=True)
    }
    assert len(accepted) and candidate_pairs.issuperset(
        zip(probe_indices[accepted], source_indices[accepted], strict=True)
    )


@pytest.mark.parametrize(
    "search", [PassageSearch(12, 2, 100, 4, 2), PassageSearch(10, 3, 80, 3, 3)]
)
def test_removes_all_exact_duplicates_among_common_phrases(spark, monkeypatch, search):
    monkeypatch.setattr(steps, "BROADCAST_VALUES", 0)
    rng = random.Random(0)
    phrases = [generate_words(seed, 3 + seed % 3) for seed in range(9)]
    texts = {
        doc_id: " ".join(
            word for phrase in rng.choices(phrases, k=9) for word in phrase
        )
        for doc_id in range(-30, 30)
    }
    expected = find_exact_duplicate_positions(texts, search.min_words)
    windows_by_doc = {}
    for doc_id, text in texts.items():
        shingles = list(
            zip(
                *(text.split()[offset:] for offset in range(search.shingle_words)),
                strict=False,
            )
        )
        # A source window may be truncated at either end of its document.
        windows_by_doc[doc_id] = [
            Counter(shingles[max(pos, 0) : pos + search.width])
            for pos in range(-1, len(shingles))
        ]

    def has_earlier_match(window: Counter, doc_id: int) -> bool:
        overlaps = (
            (window & other).total()
            for source_id in texts
            if source_id < doc_id
            for other in windows_by_doc[source_id]
        )
        return any(
            100 * overlap >= search.percent * (2 * search.width - overlap)
            for overlap in overlaps
        )

    assert sum(map(len, expected.values())) > 200
    for row in passages.remove_repeats(
        make_documents_df(spark, texts), search
    ).collect():
        assert get_removed_positions(row) >= expected[row.doc_id]
        for pos in get_removed_positions(row) - expected[row.doc_id]:
            covering_windows = windows_by_doc[row.doc_id][
                max(pos - search.min_words + 2, 1) : pos + 2
            ]
            assert any(
                has_earlier_match(window, row.doc_id) for window in covering_windows
            )


def test_removal_preserves_layout_and_handles_duplicate_at_end_of_long_text(spark):
    shared = " ".join(generate_words(0, 60))
    long_text = " ".join(generate_words(1, 80_000))
    texts = [
        shared,
        f"é\n\n{shared}\n\nü\n",
        f" {shared} tail",
        f"head\n{shared}\n",
        f" {shared}\n",
    ]
    texts.append(f"{long_text} {shared}")
    deduplicated_df = passages.remove_repeats(make_documents_df(spark, texts))
    assert [
        text for _, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ] == [shared, "é\n\nü\n", " tail", "head", "", long_text]


def test_removal_handles_edge_cases_and_duplicate_rows_and_preserves_columns(spark):
    shared = " ".join(generate_words(0, 60))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, shared),
        (20, shared),
        (21, shared),
        (21, ""),
        (None, shared),
    ]
    rows.append((22, "again " * 99))
    input_df = with_conflicting_columns(
        make_documents_df_from_pairs(spark, rows),
        "passages",
        "removed_words",
        "source_id",
    )
    deduplicated_df = passages.remove_repeats(input_df)
    assert sorted(deduplicated_df.columns) == sorted(input_df.columns)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, shared),
        *enumerate(EDGE_CASE_TEXTS),
        (20, shared),
        (21, ""),
        (22, ""),
    ]
    assert passages.remove_repeats(make_documents_df(spark, [])).count() == 0


def test_deduplicated_texts_removes_exact_duplicates_and_preserves_unique_documents(
    spark, sample
):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}
    expected = find_exact_duplicate_positions(texts, 50)
    short_matches = find_exact_duplicate_positions(texts, 20)
    actual = queries.deduplicated_texts(spark, sample).collect()
    assert len(actual) == len(texts)
    for row in actual:
        removed_positions = get_removed_positions(row)
        assert removed_positions >= expected[row.doc_id] and (
            short_matches[row.doc_id] or not removed_positions
        )
        assert words_of(row.text) == [
            word
            for pos, word in enumerate(words_of(texts[row.doc_id]))
            if pos not in removed_positions
        ]
