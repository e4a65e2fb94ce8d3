"""Validate ratings against brute-force reference solutions of their defining equations."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from scorebox import schemas
from scorebox.operators import expected_runs, fixed_point, team_ratings
from scorebox.operators.networks import laid_out
from scorebox.queries import ratings
from scorebox.sources.scratch import checkpoint
from tests.builders import (
    make_delivery,
    make_document,
    make_df,
    make_innings,
    read_table,
    collect_sorted_rows,
    write_tables,
)
from tests.plain import (
    get_deliveries,
    get_nested,
    is_legal,
    get_match_date,
    read_valid_batting_events,
)


def extract_game_results(docs: list[dict]) -> list[tuple]:
    """Return `(date, first team, second team, first team's score)` for each won or tied game."""
    games = []
    for doc in docs:
        teams = get_nested(doc, "info.teams") or []
        winner = get_nested(doc, "info.outcome.winner")
        if len(teams) == 2 and None not in teams and teams[0] != teams[1]:
            if winner in teams:
                games.append((get_match_date(doc), *teams, float(winner == teams[0])))
            elif winner is None and get_nested(doc, "info.outcome.result") == "tie":
                games.append((get_match_date(doc), *teams, 0.5))
    return games


def compute_exact_strengths(docs: list[dict]) -> dict[str, float]:
    games = [game[1:] for game in extract_game_results(docs) if game[3] != 0.5]
    teams = sorted({team for game in games for team in game[:2]})
    wins = np.zeros((len(teams), len(teams)))
    for first_team, second_team, score in games:
        winner, loser = (
            (first_team, second_team) if score else (second_team, first_team)
        )
        wins[teams.index(winner), teams.index(loser)] += 1
    strength = np.ones(len(teams))
    for _ in range(100_000):
        exposure = ((wins + wins.T) / np.add.outer(strength, strength)).sum(
            axis=1
        ) + 2 / (strength + 1)
        strength, previous_strength = (wins.sum(axis=1) + 1) / exposure, strength
        if np.allclose(strength, previous_strength, rtol=1e-11, atol=0):
            break
    return dict(zip(teams, strength, strict=True))


def make_game(
    doc_id: int, winner: str, loser: str, match_date: date = date(2024, 5, 1)
) -> dict:
    return make_document(
        doc_id, day=match_date, teams=[winner, loser], outcome={"winner": winner}
    )


def test_team_strengths_match_reference_solution(spark, odd_data, tmp_path):
    rng = random.Random(3)
    leagues = [[f"{league}{team}" for team in range(6)] for league in "abcd"]
    pairs = [
        sorted(rng.sample(league, 2), reverse=rng.random() < 0.3)
        for league in leagues
        for _ in range(80)
    ]
    pairs += [("unbeaten", rng.choice(rng.choice(leagues))) for _ in range(160)]
    docs = read_table(odd_data, "match_docs") + [
        make_game(-i, *pair) for i, pair in enumerate(pairs)
    ]
    result_df = ratings.team_strength_ratings(
        spark, write_tables(tmp_path, match_docs=docs)
    )
    assert dict(collect_sorted_rows(result_df, "team", "strength")) == pytest.approx(
        compute_exact_strengths(docs), rel=1e-3
    )
    assert collect_sorted_rows(
        result_df.where("team = 'unbeaten'"), "games", "wins"
    ) == [(160, 160)]


def test_elo_updates_use_start_of_month_ratings(spark, tmp_path):
    rng = random.Random(4)
    months = [
        date(2023, 11, 5),
        date(2023, 12, 31),
        *(date(2024, month, 1) for month in (1, 4, 5, 6, 7, 12)),
    ]
    docs = [
        make_game(i, *rng.sample("abcdefghij", 2), months[i % 8]) for i in range(25)
    ]
    docs += [
        make_game(40 + i, "a", opponent, months[2])
        for i, opponent in enumerate("bbcdefghij")
    ]
    docs += [
        make_document(
            30,
            teams=["a", "b"],
            outcome={"result": "tie"},
            dates=[months[3], None, months[0]],
        ),
        make_document(31, teams=["a", "b"], outcome={"result": "no result"}),
        make_document(32, teams=["a", "a"], outcome={"winner": "a"}),
        make_document(33, teams=["a", None], outcome={"winner": "a"}),
        make_document(34, teams=["a", "b"], outcome={"winner": "stranger"}),
        make_document(35, teams=["a", "b"], outcome={"winner": "a"}, dates=None),
        {"doc_id": 36},
    ]
    results_by_month = defaultdict(list)
    current_ratings = defaultdict(lambda: 1500.0)
    expected = []
    for match_date, first_team, second_team, score in extract_game_results(docs):
        if match_date:
            results_by_month[match_date.replace(day=1)] += [
                (first_team, second_team, score),
                (second_team, first_team, 1 - score),
            ]
    for month, results in sorted(results_by_month.items()):
        start_ratings = current_ratings.copy()
        for team, opponent, score in results:
            current_ratings[team] += 20 * (
                score
                - 1
                / (1 + 10 ** ((start_ratings[opponent] - start_ratings[team]) / 400))
            )
        game_counts = Counter(team for team, _, _ in results)
        expected += [
            (team, month, games, pytest.approx(current_ratings[team], rel=1e-12))
            for team, games in game_counts.items()
        ]
    assert collect_sorted_rows(
        ratings.team_elo_history(spark, write_tables(tmp_path, match_docs=docs))
    ) == sorted(expected)
    split_hubs_df = team_ratings.compute_elo_history(
        make_df(spark, docs, schemas.MATCH_DOC), edges_per_task=15
    )
    assert collect_sorted_rows(split_hubs_df) == sorted(expected)


def test_team_pools_find_connected_components_in_long_chain(spark):
    teams = [f"team {i:03}" for i in range(120)]
    docs = [make_game(i, *pair) for i, pair in enumerate(pairwise(teams))] + [
        make_document(-1, teams=["alone", None])
    ]
    pools_df = team_ratings.find_team_pools(make_df(spark, docs, schemas.MATCH_DOC))
    assert Counter(collect_sorted_rows(pools_df, "pool", "pool_size", "opponents")) == {
        ("alone", 1, 0): 1,
        ("team 000", 120, 1): 2,
        ("team 000", 120, 2): 118,
    }


def test_adjusted_rates_match_ridge_regression(spark, odd_data):
    balls = [
        ball
        for ball in read_valid_batting_events(odd_data)
        if ball["bowler"] is not None
    ]
    matchups = [
        (("Batting", ball["batsman"]), ("Bowling", ball["bowler"])) for ball in balls
    ]
    counts = Counter(player for matchup in matchups for player in matchup)
    design_matrix = np.array(
        [[player in matchup for player in counts] for matchup in matchups], dtype=float
    )
    runs = np.array([ball["runs_batter"] for ball in balls])
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 60 * np.eye(len(counts)),
        design_matrix.T @ (runs - runs.mean()),
    )
    expected = [
        (
            *player,
            counts[player],
            pytest.approx(100 * total / counts[player]),
            pytest.approx(100 * rate, rel=1e-3),
        )
        for player, total, rate in zip(
            counts, design_matrix.T @ runs, runs.mean() + effects, strict=True
        )
    ]
    assert collect_sorted_rows(
        ratings.opponent_adjusted_ratings(spark, odd_data)
    ) == sorted(expected)


def test_dominance_scores_match_pagerank_solution(spark, odd_data):
    edge_weights = Counter()
    for ball in read_table(odd_data, "ball_events"):
        batsman, bowler = ball["batsman"], ball["bowler"]
        if None not in (batsman, bowler) and batsman != bowler:
            if ball["runs_batter"] in (4, 6):
                edge_weights[bowler, batsman] += 1
            elif ball["runs_total"] == 0:
                edge_weights[batsman, bowler] += 1
    players = sorted({player for edge in edge_weights for player in edge})
    adjacency = np.array(
        [[edge_weights[source, target] for target in players] for source in players]
    )
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(row), 1 / len(row))
            for row in adjacency
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(players)) - 0.85 * transition_matrix.T, np.full(len(players), 0.15)
    )
    expected = zip(
        players,
        adjacency.sum(axis=0),
        (pytest.approx(score, rel=1e-3) for score in scores),
        strict=True,
    )
    assert collect_sorted_rows(ratings.player_dominance_rank(spark, odd_data)) == list(
        expected
    )


def extract_transitions(docs: list[dict]) -> list[tuple]:
    """Return `(state, next state, runs, delivery)` for every ball in a twenty-over first innings."""
    transitions = []
    for doc in docs:
        if (get_nested(doc, "info.overs"), get_nested(doc, "info.balls_per_over")) == (
            20,
            6,
        ) and len(doc["innings"] or []) >= 2:
            state = (0, 0)
            balls = get_deliveries(doc["innings"][0])
            for ball_number, ball in enumerate(balls, 1):
                wickets_lost = sum(
                    get_nested(wicket, "kind") != "retired hurt"
                    for wicket in get_nested(ball, "wickets") or []
                )
                next_state = (state[0] + is_legal(ball), state[1] + wickets_lost)
                transitions.append(
                    (
                        state,
                        next_state if ball_number < len(balls) else None,
                        get_nested(ball, "runs.total") or 0,
                        ball,
                    )
                )
                state = next_state
    return transitions


def solve_state_values(transitions: list[tuple]) -> dict[tuple, float]:
    state_index = {
        state: i
        for i, state in enumerate({transition[0] for transition in transitions})
    }
    coefficients = np.zeros((len(state_index), len(state_index)))
    totals = np.zeros(len(state_index))
    for state, next_state, runs, _ in transitions:
        totals[state_index[state]] += runs
        coefficients[state_index[state], state_index[state]] += 1
        if next_state:
            coefficients[state_index[state], state_index[next_state]] -= 1
    return dict(zip(state_index, np.linalg.solve(coefficients, totals), strict=True))


def compute_expected_rows(docs: list[dict]) -> list[tuple]:
    transitions = extract_transitions(docs)
    visits = Counter(transition[0] for transition in transitions)
    values = solve_state_values(transitions)
    return sorted(
        (*state, count, pytest.approx(values[state], abs=1e-9))
        for state, count in visits.items()
    )


def test_expected_runs_match_markov_chain_solution(spark, odd_data):
    assert collect_sorted_rows(
        ratings.expected_runs_table(spark, odd_data)
    ) == compute_expected_rows(read_table(odd_data, "match_docs"))


def test_markov_chain_too_large_to_collect_is_solved_with_joins(spark):
    rng = random.Random(8)
    deliveries = [
        make_delivery(0),
        make_delivery(4),
        make_delivery(0, wides=1),
        make_delivery(0, out="bowled"),
        make_delivery(0, 1, "stumped"),
        None,
    ]
    docs = [
        make_document(doc_id, make_innings("Reds", rng.choices(deliveries, k=7)), None)
        for doc_id in range(30)
    ]
    result_df = expected_runs.compute_expected_runs(
        make_df(spark, docs, schemas.MATCH_DOC)
    )
    assert collect_sorted_rows(result_df) == compute_expected_rows(docs)


def test_run_impact_equals_runs_plus_change_in_expected_runs(spark, odd_data):
    transitions = extract_transitions(read_table(odd_data, "match_docs"))
    values = solve_state_values(transitions) | {None: 0.0}
    impacts_by_player = defaultdict(list)
    for state, next_state, runs, ball in transitions:
        impact = runs + values[next_state] - values[state]
        impacts_by_player["Batting", get_nested(ball, "batter")].append(impact)
        impacts_by_player["Bowling", get_nested(ball, "bowler")].append(-impact)
    assert collect_sorted_rows(ratings.player_run_impact(spark, odd_data)) == sorted(
        (
            *player,
            len(impacts),
            pytest.approx(sum(impacts), abs=1e-6),
            pytest.approx(100 * np.mean(impacts), abs=1e-6),
        )
        for player, impacts in impacts_by_player.items()
        if None not in player
    )


def test_wide_transitions_to_same_state(spark, tmp_path):
    first_innings = make_innings(
        "Reds",
        [make_delivery(0, wides=1), make_delivery(4), make_delivery(0, out="bowled")],
    )
    data_dir = write_tables(
        tmp_path, match_docs=[make_document(1, first_innings, make_innings("Blues"))]
    )
    assert collect_sorted_rows(ratings.expected_runs_table(spark, data_dir)) == [
        (0, 0, 2, 5.0),
        (1, 0, 1, 0.0),
    ]


def make_star_graph(spark, num_leaves: int):
    """Build a bidirectional star graph centered on node 0, using each node's ID as its value."""
    outbound_edges_df = spark.range(1, num_leaves + 1).selectExpr(
        "0L AS source", "id AS target"
    )
    nodes_df = spark.range(num_leaves + 1).selectExpr(
        "id AS node", "double(id) AS value"
    )
    return nodes_df, outbound_edges_df.union(
        outbound_edges_df.select("target", "source")
    )


def test_hub_edges_are_split_across_partitions_without_losing_messages(spark):
    with laid_out(*make_star_graph(spark, 400), edges_per_task=100) as network:
        max_partition_size = (
            network.edges.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        value_diff = col("source_value") - col("target_value")
        message_totals = collect_sorted_rows(
            network.gather(network.nodes, {"lead": value_diff}, mutual=True),
            "node",
            "lead",
        )
    assert max_partition_size < 250
    assert message_totals == [
        (0, sum(range(401))),
        *((leaf, -leaf) for leaf in range(1, 401)),
    ]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_fixed_point_converges_despite_cache_loss_after_each_iteration(
    spark, monkeypatch
):
    def checkpoint_and_unpersist_all(df):
        checkpointed_df = checkpoint(df)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return checkpointed_df

    monkeypatch.setattr(fixed_point, "checkpoint", checkpoint_and_unpersist_all)
    update_rule = {
        "message": col("source_value"),
        "proposal": 1 + col("inflow") / 4,
        "error": F.max(F.abs("step")),
    }
    converged_df = fixed_point.solve_fixed_point(
        *make_star_graph(spark, 2), **update_rule, tolerance=1e-8
    )
    assert dict(collect_sorted_rows(converged_df)) == pytest.approx(
        {0: 12 / 7, 1: 10 / 7, 2: 10 / 7}
    )


def test_fixed_point_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "MOST_SWEEPS", 3)
    divergent_rule = {
        "message": lit(0.0),
        "proposal": col("value") + 1,
        "error": F.max(F.abs("step")),
    }
    with pytest.raises(fixed_point.NotConverged):
        fixed_point.solve_fixed_point(
            *make_star_graph(spark, 3), **divergent_rule, tolerance=1e-3
        )


def test_network_does_not_modify_caller_session_config(spark):
    original_conf = spark.conf.getAll
    with laid_out(*make_star_graph(spark, 4)) as network:
        assert spark.conf.getAll == original_conf
        assert (
            network.nodes.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
            == "false"
        )
