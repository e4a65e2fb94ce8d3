"""Test sketches, bootstrap resampling and nearest-neighbour search against exact counts and brute-force searches."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode_outer, udf, when

from scorebox.operators import bootstrap, neighbours, sketches
from scorebox.operators.players import PROFILE_BUCKETS
from scorebox.plans import incremental
from scorebox.queries import definitions, estimates, players
from scorebox.sources.scratch import create_small_df
from tests.builders import make_event, make_df, read_table, collect_sorted_rows
from tests.comparison import fetch_sql_rows
from tests.plain import compute_batting_profiles


def test_approx_quantiles_are_within_rank_error_bound(spark, odd_data):
    rates = defaultdict(list)
    for role, _, _, rate in fetch_sql_rows(
        f"FROM {definitions.performances_of('ball_events')} ORDER BY rate", odd_data
    ):
        rates[role].append(rate)
    actual = collect_sorted_rows(estimates.approx_rate_quantiles(spark, odd_data))
    assert [row[:2] for row in actual] == [
        (role, percentile)
        for role in sorted(rates)
        for percentile in (1, 5, 25, 50, 75, 95, 99)
    ]
    for role, percentile, group_size, rate in actual:
        ranks = [rank for rank, value in enumerate(rates[role], 1) if value == rate]
        assert group_size == len(rates[role])
        assert (
            min(abs(rank - group_size * percentile / 100) for rank in ranks)
            <= 0.001 * group_size + 1
        )


def test_approx_distinct_counts_are_within_tolerance_in_every_period(spark, odd_data):
    balls_by_period = defaultdict(list)
    for ball in read_table(odd_data, "ball_events"):
        for period in (
            f"{ball['event_time']:%Y-%m}",
            f"{ball['event_time']:%Y}",
            "all",
        ):
            balls_by_period[period].append(ball)
    expected = []
    for period, balls in sorted(balls_by_period.items()):
        names = {
            ball[role]
            for ball in balls
            for role in ("batsman", "bowler", "non_striker")
        } - {None}
        matches = {ball["match_id"] for ball in balls} - {None}
        pairings = {
            pair
            for ball in balls
            if None not in (pair := (ball["batsman"], ball["bowler"]))
        }
        counts = (
            pytest.approx(len(distinct), rel=0.05, abs=2)
            for distinct in (names, matches, pairings)
        )
        expected.append((period, len(balls), *counts))
    assert (
        collect_sorted_rows(estimates.approx_distinct_players(spark, odd_data))
        == expected
    )


def test_merged_sketches_count_player_once_across_batches(spark, tmp_path):
    for batch_id, names in {"first": ["Ash", "Di"], "second": ["Di", "Em", ""]}.items():
        events_df = make_df(spark, [make_event(batsman=name) for name in names])
        sketch_table = incremental.add_monthly_sketches(
            events_df, str(tmp_path), batch_id
        )
    assert collect_sorted_rows(sketches.estimate_distinct_counts(sketch_table.read()))[
        -1
    ] == ("all", 5, 6, 1, 4)


def test_finds_frequent_players_when_cardinality_exceeds_sketch_capacity(spark):
    batsman_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 900 = 1 THEN 'just busy' WHEN id % 2400 = 2 THEN 'not busy'
                      WHEN id % 300 = 4 THEN '' WHEN id % 300 = 5 THEN NULL ELSE string(id) END"""
    events_df = (
        make_df(spark, [make_event()])
        .drop("batsman")
        .selectExpr("*", "explode(sequence(0, 179999)) AS id")
    )
    events_df = events_df.repartition(8).selectExpr("*", f"{batsman_expr} AS batsman")
    assert collect_sorted_rows(sketches.find_frequent_players(events_df)) == [
        ("Batting", "", pytest.approx(600, abs=89), 179_400),
        ("Batting", "hot", pytest.approx(60_000, abs=89), 179_400),
        ("Batting", "just busy", pytest.approx(200, abs=89), 179_400),
        ("Bowling", "Bo", 180_000, 180_000),
    ]


def test_frequent_player_counts_are_within_error_bound_on_edge_case_rows(
    spark, odd_data
):
    actual = collect_sorted_rows(estimates.approx_busiest_players(spark, odd_data))
    for role, column in (("Batting", "batsman"), ("Bowling", "bowler")):
        exact_counts = Counter(
            ball[column]
            for ball in read_table(odd_data, "ball_events")
            if ball[column] is not None
        )
        approx_counts = {
            player: (deliveries, total)
            for row_role, player, deliveries, total in actual
            if row_role == role
        }
        assert approx_counts.keys() >= {
            player
            for player, count in exact_counts.items()
            if count >= 0.001 * exact_counts.total()
        }
        for player, (deliveries, total) in approx_counts.items():
            assert total == exact_counts.total()
            assert (
                abs(deliveries - exact_counts[player])
                <= 0.0005 * total
                <= exact_counts[player]
            )


def assert_valid_intervals(actual: list[tuple], events: list[dict]) -> None:
    careers = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for ball in events:
        if None not in (ball["batsman"], ball["match_id"]):
            careers[ball["batsman"]][ball["match_id"]] += (
                100 * (ball["runs_batter"] or 0),
                1,
            )
    assert [row[:2] for row in actual] == sorted(
        (name, len(match_totals))
        for name, match_totals in careers.items()
        if len(match_totals) >= 5
    )
    n_out_of_bounds = 0
    for batsman, n_matches, strike_rate, low, high in actual:
        runs, balls = np.array(list(careers[batsman].values())).T
        resample_indices = np.random.default_rng(0).integers(
            n_matches, size=(20_000, n_matches)
        )
        bounds = np.percentile(
            runs[resample_indices].sum(axis=1) / balls[resample_indices].sum(axis=1),
            (2, 9, 91, 98),
        )
        assert strike_rate == pytest.approx(runs.sum() / balls.sum())
        assert min(runs / balls) <= low <= high <= max(runs / balls)
        n_out_of_bounds += not (
            bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
        )
    assert n_out_of_bounds <= len(actual) // 100


def test_bootstrap_intervals_match_reference_percentiles_and_are_deterministic(
    spark, odd_data
):
    actual = collect_sorted_rows(players.strike_rate_intervals(spark, odd_data))
    assert_valid_intervals(actual, read_table(odd_data, "ball_events"))
    assert actual and actual == collect_sorted_rows(
        players.strike_rate_intervals(spark, odd_data)
    )


def test_chunking_preserves_bootstrap_interval(spark):
    rng = random.Random(5)
    events = [
        make_event(rng.choice((0, 0, 1, 4, 6)), match_id=str(rng.randrange(400)))
        for _ in range(3000)
    ]
    assert_valid_intervals(
        collect_sorted_rows(
            bootstrap.strike_rate_intervals(make_df(spark, events), chunk_matches=50)
        ),
        events,
    )


def test_long_career_in_small_chunks_is_resampled_across_chunks(spark):
    # Resampling each four-match chunk independently would underestimate the variance by a quarter.
    rng = np.random.default_rng(5)
    runs = rng.choice((0, 0, 1, 4, 6), 600)
    events_df = make_df(
        spark,
        [
            make_event(int(match_runs), match_id=str(index))
            for index, match_runs in enumerate(runs)
        ],
    )
    actual = bootstrap.strike_rate_intervals(
        events_df, resamples=2_000, chunk_matches=4
    ).first()
    expected = np.quantile(
        100 * rng.choice(runs, (20_000, len(runs))).mean(axis=1), (0.05, 0.95)
    )
    assert (actual.low, actual.high) == pytest.approx(
        expected, abs=0.04 * np.ptp(expected)
    )


def test_resamples_are_exploded_only_for_multi_chunk_careers(spark, monkeypatch):
    match_counts = {"Ash": 5, "Bo": 8, "Cy": 40}
    events = [
        make_event(n % 5, batsman=name, match_id=str(n))
        for name, n_matches in match_counts.items()
        for n in range(n_matches)
    ]
    explode_count = spark.sparkContext.accumulator(0)
    original_explode = posexplode_outer
    counting_udf = udf(lambda _: explode_count.add(1) or True, "boolean")
    monkeypatch.setattr(
        F,
        "posexplode_outer",
        lambda totals: original_explode(when(counting_udf("batsman"), totals)),
    )
    assert_valid_intervals(
        collect_sorted_rows(
            bootstrap.strike_rate_intervals(make_df(spark, events), chunk_matches=20)
        ),
        events,
    )
    assert explode_count.value == 2


def assert_nearest_neighbours(
    actual: list[tuple], profiles: dict[str, np.ndarray]
) -> None:
    expected = []
    for batsman, profile in sorted(profiles.items()):
        distances = sorted(
            math.dist(profile, peer_profile)
            for peer, peer_profile in profiles.items()
            if peer != batsman
        )
        expected += [
            (batsman, rank, pytest.approx(distance, abs=1e-12))
            for rank, distance in enumerate(distances[:5], 1)
        ]
    assert [
        (batsman, rank, distance) for batsman, rank, _, distance in actual
    ] == expected
    assert len(
        {(batsman, peer) for batsman, _, peer, _ in actual if peer != batsman}
    ) == len(actual)
    assert all(
        math.isclose(math.dist(profiles[a], profiles[b]), distance, abs_tol=1e-12)
        for a, _, b, distance in actual
    )


def test_similar_batsmen_match_exact_nearest_neighbours(spark, odd_data):
    assert_nearest_neighbours(
        collect_sorted_rows(players.similar_batsmen(spark, odd_data)),
        compute_batting_profiles(odd_data),
    )


@pytest.mark.parametrize("batsmen", [1, 4, 600])
def test_neighbour_search_handles_clusters_duplicates_and_outliers(spark, batsmen):
    rng = np.random.default_rng(6)
    profile_factories = (
        lambda: np.full(5, 0.2),
        lambda: rng.dirichlet([900, 800, 200, 300, 100]),
        lambda: rng.dirichlet([0.3] * 5),
    )
    profiles = {
        f"batsman {index}": profile_factories[index % 3]() for index in range(batsmen)
    }
    schema = ", ".join(
        ["batsman string", *(f"{bucket} double" for bucket in PROFILE_BUCKETS)]
    )
    profiles_df = create_small_df(
        spark, [(name, *profile) for name, profile in profiles.items()], schema
    )
    assert_nearest_neighbours(
        collect_sorted_rows(neighbours.find_nearest_peers(profiles_df)), profiles
    )


def test_candidate_pairs_per_profile_stay_bounded_as_input_grows(spark):
    def compute_pairs_per_profile(n_batsmen: int) -> float:
        profiles = (
            np.random.default_rng(7).dirichlet([35, 35, 10, 12, 6], n_batsmen).tolist()
        )
        schema = ", ".join(
            ["batsman string", *(f"{bucket} double" for bucket in PROFILE_BUCKETS)]
        )
        profiles_df = create_small_df(
            spark,
            [(str(index), *profile) for index, profile in enumerate(profiles)],
            schema,
        )
        return (
            neighbours.find_candidate_pairs(profiles_df, wanted=6).count() / n_batsmen
        )

    avg_pairs_small = compute_pairs_per_profile(1_500)
    avg_pairs_large = compute_pairs_per_profile(30_000)
    # In a small dataset, many profiles lie at the edge of the cluster and have fewer neighbouring boxes to search.
    assert avg_pairs_large < 1.5 * avg_pairs_small < 170
