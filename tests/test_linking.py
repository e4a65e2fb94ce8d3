"""Record linkage: matching feed events to documents by content, and name variants to canonical names."""

import random
from collections import Counter, defaultdict
from datetime import date

from scorebox import schemas
from scorebox.operators import linking
from scorebox.queries import audits
from tests.builders import (
    START_TIME,
    make_delivery,
    make_document,
    make_event,
    make_df,
    make_innings,
    read_table,
    collect_sorted_rows,
)
from tests.plain import get_deliveries, get_nested

SECONDS_PER_DAY = 86_400


def scores(seed: int) -> list[list[tuple[str, int]]]:
    """Generate six overs of (batsman, runs) pairs, one pair per ball."""
    rng = random.Random(seed)
    return [
        [(f"Batsman {seed}", runs) for runs in rng.choices((0, 1, 2, 4, 6), k=6)]
        for _ in range(6)
    ]


def as_document(doc_id: int, overs: list[list[tuple]]) -> dict:
    return make_document(
        doc_id,
        make_innings(
            "Reds",
            *(
                [make_delivery(runs, batter=name) for name, runs in over]
                for over in overs
            ),
        ),
    )


def as_feed(overs: list[list[tuple]], match_id: str | None, day: int) -> list[dict]:
    return [
        make_event(
            runs,
            day * SECONDS_PER_DAY,
            match_id=match_id,
            over=over_index,
            ball=ball,
            batsman=name,
        )
        for over_index, over in enumerate(overs)
        for ball, (name, runs) in enumerate(over, 1)
    ]


def test_fixtures_are_linked_by_deliveries_regardless_of_id_and_date(spark):
    docs = [
        *(as_document(seed, scores(seed)) for seed in (1, 2, 3, 4)),
        as_document(20, scores(2)),
        {"doc_id": 30},
    ]
    feed_events = [
        *as_feed(scores(1), "1", day=0) * 2,
        *as_feed(scores(2)[:4], "1", day=0),
        *as_feed(scores(3), "1", day=0),
        *as_feed(scores(4)[:1], "1", day=3),
        *as_feed(scores(1)[:2], "001", day=2),
        *as_feed(scores(1), None, day=4),
        {"event_time": START_TIME},
    ]
    links_df = linking.link_fixtures(
        make_df(spark, feed_events),
        linking.fingerprint_official_balls(make_df(spark, docs, schemas.MATCH_DOC)),
    )
    actual = collect_sorted_rows(links_df, "match_id", "doc_id", "shared_balls")
    assert actual == [
        ("001", 1, 12),
        ("1", 1, 36),
        ("1", 2, 24),
        ("1", 3, 36),
        ("1", 20, 24),
    ]


def test_each_event_is_assigned_exactly_one_fixture(spark):
    docs_df = make_df(
        spark,
        [as_document(seed, scores(seed)) for seed in (1, 2, 3)],
        schemas.MATCH_DOC,
    )
    feed_events = [
        *as_feed(scores(1), "1", day=0),
        *as_feed(scores(2), "1", day=2) * 2,
        make_event(44, match_id="1"),
        make_event(match_id="1", bowler="Stranger"),
        *as_feed(scores(2), "1", day=3),
        *as_feed(scores(3), "007", day=9),
        *[make_event(match_id=match_id) for match_id in ("7", "", None)],
    ]
    fixture_counts_df = (
        linking.with_fixture_keys(make_df(spark, feed_events), docs_df)
        .groupBy("match_id", "doc_id", "fed_date")
        .count()
    )
    assert collect_sorted_rows(fixture_counts_df) == [
        (None, None, None, 2),
        ("007", 3, None, 36),
        ("1", None, date(2024, 5, 1), 1),
        ("1", None, date(2024, 5, 4), 36),
        ("1", 1, None, 37),
        ("1", 2, None, 72),
        ("7", None, None, 1),
    ]


def test_link_counts_use_distinct_non_null_deliveries_for_each_document(spark):
    docs_df = make_df(
        spark,
        [as_document(doc_id, scores(1)) for doc_id in (1, 1, 2, None)],
        schemas.MATCH_DOC,
    )
    feed_events = [
        *as_feed(scores(1), "1", day=0),
        make_event(44, match_id="1"),
        make_event(None, match_id="1"),
        make_event(match_id=""),
    ]
    links_df = linking.link_fixtures(
        make_df(spark, feed_events * 2), linking.fingerprint_official_balls(docs_df)
    )
    assert collect_sorted_rows(links_df) == [
        ("1", "Reds", doc_id, 36, 37, 36) for doc_id in (None, 1, 2)
    ]


def test_single_feed_scan_finds_links_and_innings_without_known_deliveries(
    spark, monkeypatch
):
    null_run_events = [
        make_event(None, match_id="1", inning=team) for team in ("Blues", "")
    ]
    null_run_events += [
        make_event(None, match_id="7", inning=team) for team in ("Reds", "Blues", None)
    ]
    materialized_dfs = []
    original_materialize = linking.materialize
    feed_df = original_materialize(
        make_df(spark, [*as_feed(scores(1), "1", day=0), *null_run_events])
    )
    monkeypatch.setattr(
        linking,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    keyed_df = linking.with_fixture_keys(
        feed_df, make_df(spark, [as_document(1, scores(1))], schemas.MATCH_DOC)
    )
    actual = Counter(collect_sorted_rows(keyed_df, "match_id", "doc_id", "fed_date"))
    assert actual == {
        ("1", 1, None): 36,
        ("1", None, date(2024, 5, 1)): 2,
        ("7", None, None): 3,
    }
    feed_scan_columns = [
        df.columns
        for df in materialized_dfs
        if set(df.inputFiles()) & set(feed_df.inputFiles())
    ]
    assert feed_scan_columns == [["match_id", "inning", "doc_id"]]


def test_content_based_links_agree_with_match_numbers(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = {doc["doc_id"]: doc for doc in read_table(data_dir, "match_docs")}
    match_numbers = {
        doc_id: get_nested(doc, "info.event.match_number")
        for doc_id, doc in docs.items()
    }
    links = collect_sorted_rows(
        audits.feed_fixture_links(spark, data_dir), "match_id", "doc_id"
    )
    feed_matchups = defaultdict(set)
    for event in read_table(data_dir, "ball_events"):
        feed_matchups[event["match_id"]].add((event["batsman"], event["bowler"]))
    for match_id, doc_id in links:
        if match_numbers[doc_id] is None:
            # Fall back to comparing batter-bowler pairs when the document has no match number.
            doc_matchups = {
                (delivery["batter"], delivery["bowler"])
                for innings in docs[doc_id]["innings"]
                for delivery in get_deliveries(innings)
            }
            assert len(doc_matchups & feed_matchups[match_id]) > 0.9 * len(doc_matchups)
        else:
            assert match_numbers[doc_id] == int(match_id)
    match_number_counts = Counter(map(str, match_numbers.values()))
    unambiguous_ids = {
        match_id for match_id in feed_matchups if match_number_counts[match_id] == 1
    }
    assert len(unambiguous_ids - dict(links).keys()) < 0.02 * len(unambiguous_ids)


def test_name_matching_normalizes_case_whitespace_and_unicode_but_keeps_accents(spark):
    canonical_name = "Zo\u00eb Ash"
    variants = [" Zo\u00eb  Ash", "ZO\u00cb ASH", "Zoe\u0308 Ash", "Zo\u00eb\u00a0Ash"]
    ball_events = [
        make_event(batsman=name)
        for name in (canonical_name, *variants, "Zoe Ash", "", " ", None)
    ] + [make_event(bowler=canonical_name)]
    assert collect_sorted_rows(
        linking.find_name_variants(make_df(spark, ball_events))
    ) == [(variant, 1, canonical_name, 2) for variant in variants]


def test_per_delivery_lookup_runs_only_for_shared_match_ids(spark, monkeypatch):
    feed_events = [
        event
        for seed, match_id in enumerate(("1", "1", "7", None))
        for event in as_feed(scores(seed), match_id, 0)
    ]
    docs_df = make_df(
        spark, [as_document(seed, scores(seed)) for seed in range(3)], schemas.MATCH_DOC
    )
    looked_up_ids = set()
    original_lookup = linking.lookup

    def spy_lookup(df, lookup_df, join_keys, *args):
        if "day" in join_keys:
            looked_up_ids.update(collect_sorted_rows(df, "match_id"))
        return original_lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(linking, "lookup", spy_lookup)
    actual = Counter(
        collect_sorted_rows(
            linking.with_fixture_keys(make_df(spark, feed_events), docs_df),
            "match_id",
            "doc_id",
            "fed_date",
        )
    )
    assert actual == {
        ("1", 0, None): 36,
        ("1", 1, None): 36,
        ("7", 2, None): 36,
        (None, None, None): 36,
    }
    assert looked_up_ids == {("1",)}
