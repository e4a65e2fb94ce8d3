"""Model tests: features against plain Python references, quality on held-out matches, and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from scorebox.models import par_scores, win_probability
from scorebox.models.store import load_evaluation
from scorebox.queries import learned
from scorebox.sources.scratch import create_small_df
from tests.builders import (
    make_delivery,
    make_document,
    make_event,
    make_innings,
    read_table,
    collect_sorted_rows,
    write_tables,
)
from tests.plain import (
    get_deliveries,
    get_nested,
    get_match_date,
    read_valid_batting_events,
    compute_batting_profiles,
    compute_innings_score,
)


@pytest.fixture(scope="module")
def large_data(data_root) -> str:
    """Return the path of a dataset large enough for meaningful held-out error metrics."""
    return str(data_root / "sf0.1")


def read_held_out_matches(data_dir: str) -> list[dict]:
    return [
        doc
        for doc in read_table(data_dir, "match_docs")
        if (get_nested(doc, "info.overs"), get_nested(doc, "info.balls_per_over"))
        == (20, 6)
        and len(doc["innings"] or []) >= 2
        and (get_match_date(doc) or date.min).year >= 2025
    ]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, odd_data):
    runs_by_batsman_match = defaultdict(list)
    for event in read_table(odd_data, "ball_events"):
        runs_by_batsman_match[event["batsman"], event["match_id"]].append(
            event["runs_batter"] or 0
        )
    features = {
        key: (
            np.mean(runs),
            math.log(len(runs)),
            np.isin(runs, 0).mean(),
            np.isin(runs, (4, 6)).mean(),
        )
        for key, runs in runs_by_batsman_match.items()
        if None not in key and len(runs) >= 10
    }
    centered = np.array(list(features.values()))
    centered -= centered.mean(axis=0)
    distances = (
        centered @ np.linalg.inv(np.cov(centered.T) + 1e-6 * np.eye(4)) * centered
    ).sum(axis=1)
    expected = [
        (*key, pytest.approx(distance), distance >= 13.28)
        for key, distance in zip(features, distances, strict=True)
    ]
    assert collect_sorted_rows(
        learned.multivariate_anomaly_model(spark, odd_data)
    ) == sorted(expected)


def test_single_performance_has_null_anomaly_score(spark, tmp_path):
    data_dir = write_tables(tmp_path, ball_events=[make_event()] * 10)
    assert collect_sorted_rows(learned.multivariate_anomaly_model(spark, data_dir)) == [
        ("Ash", "7", None, False)
    ]


def test_style_clusters_explain_profile_variance_and_are_deterministic(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    actual = collect_sorted_rows(learned.batting_style_clusters(spark, data_dir))
    profiles = compute_batting_profiles(data_dir)
    names, _, cluster_ids, distances = map(np.array, zip(*actual, strict=True))
    points = np.array([profiles[name] for name in names])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert list(names) == sorted(profiles)
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[cluster_ids], axis=1)
    )
    assert (distances**2).sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    assert [
        row[2]
        for row in collect_sorted_rows(learned.batting_style_clusters(spark, data_dir))
    ] == list(cluster_ids)


@pytest.mark.parametrize(
    "scores", [(1, 1, 1), (0, 0, 1), (0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 4, 6)]
)
def test_each_distinct_profile_gets_one_cluster_with_contiguous_ids(
    spark, tmp_path, scores
):
    events = [
        make_event(runs, batsman=f"{runs} {index}") for index, runs in enumerate(scores)
    ] * 60
    events += [make_event(None), make_event(44), make_event(batsman=None)] * 60
    actual = collect_sorted_rows(
        learned.batting_style_clusters(
            spark, write_tables(tmp_path, ball_events=events)
        )
    )
    assert len(actual) == len(scores)
    assert len(
        {(batsman[0], cluster_id) for batsman, _, cluster_id, _ in actual}
    ) == len(set(scores))
    assert {cluster_id for _, _, cluster_id, _ in actual} == set(
        range(len(set(scores)))
    )


def test_chase_features_reflect_state_before_each_over(spark, odd_data):
    expected = []
    for doc in read_held_out_matches(odd_data):
        (first_innings, chase), winner = doc["innings"][:2], get_nested(
            doc, "info.outcome.winner"
        )
        for completed_overs in range(
            len(get_nested(chase, "overs") or []) if winner is not None else 0
        ):
            runs, wickets = compute_innings_score(chase, completed_overs)
            runs_needed = compute_innings_score(first_innings)[0] + 1 - runs
            expected.append(
                (
                    doc["doc_id"],
                    completed_overs + 1,
                    runs_needed,
                    wickets,
                    winner == chase["team"],
                )
            )
    actual = collect_sorted_rows(learned.win_probability_model(spark, odd_data))
    assert expected and [row[:-1] for row in actual] == sorted(expected)
    assert all(0 <= row[-1] <= 1 for row in actual)


def test_turning_point_is_largest_probability_shift_toward_result(spark):
    probabilities_by_chase = {
        (1, True): (0.5, 0.1, 0.4, 0.9),
        (2, False): (0.3, 0.9, 0.8),
        (3, True): (0.5, 0.75),
    }
    rows = [
        (*chase, over, probability)
        for chase, probabilities in probabilities_by_chase.items()
        for over, probability in enumerate(probabilities, 1)
    ]
    scored_df = create_small_df(
        spark, rows, "doc_id long, chase_won boolean, over_no int, probability double"
    )
    actual = collect_sorted_rows(
        win_probability.find_turning_points(scored_df).drop("chase_won")
    )
    assert actual == [(1, 3, 0.4, 0.9), (2, 3, 0.8, 0.0), (3, 1, 0.5, 0.75)]


def test_every_scored_chase_has_one_turning_point(spark, odd_data):
    outcome_probabilities = defaultdict(list)
    for doc_id, *_, won, probability in collect_sorted_rows(
        learned.win_probability_model(spark, odd_data)
    ):
        outcome_probabilities[doc_id].append(probability if won else 1 - probability)
    expected = [
        (doc_id, np.argmax(np.diff([*probabilities, 1])) + 1)
        for doc_id, probabilities in outcome_probabilities.items()
    ]
    assert (
        collect_sorted_rows(
            learned.chase_turning_points(spark, odd_data), "doc_id", "over_no"
        )
        == expected
    )


def test_par_score_is_monotonic_in_overs_and_wickets_and_capped_at_first_innings_total(
    spark, odd_data, tmp_path
):
    assert not learned.rain_par_scores(spark, odd_data, str(tmp_path)).isEmpty()
    states = [
        (1, overs, 200, 1, wickets, date.max)
        for overs in range(5, 22)
        for wickets in range(12)
    ]
    schema = (
        "doc_id long, overs int, first_total long, runs long, wickets long, day date"
    )
    scored_df = par_scores.score(create_small_df(spark, states, schema), str(tmp_path))
    par_grid = np.array(
        collect_sorted_rows(scored_df, "overs", "wickets", "par_score")
    )[:, 2].reshape(17, 12)
    assert (np.diff(par_grid, axis=0) >= 0).all() and (
        np.diff(par_grid, axis=1) >= 0
    ).all()
    assert (
        0 < par_grid[0, 0] <= 50
        and (par_grid[15:] == 200).all()
        and (par_grid[:, 10:] == 200).all()
    )


def test_par_scores_cover_abandoned_chases_and_ignore_retired_hurt(spark, tmp_path):
    over = [make_delivery()] * 6
    retirement_over = [make_delivery(out="retired hurt"), *[make_delivery()] * 5]
    chases = {1: [over] * 8, 2: [retirement_over, *[over] * 7, over[:4]]}
    no_result_kwargs = {"day": date(2025, 5, 1), "outcome": {"result": "no result"}}
    first_innings = make_innings("Reds", *[over] * 20)
    docs = [
        make_document(
            doc_id, first_innings, make_innings("Blues", *overs), **no_result_kwargs
        )
        for doc_id, overs in chases.items()
    ]
    scored_df = learned.rain_par_scores(spark, write_tables(tmp_path, match_docs=docs))
    actual = collect_sorted_rows(
        scored_df, "doc_id", "overs", "runs", "wickets", "par_score", "chase_won"
    )
    # With no training data, par falls just below the score implied by the first innings' run rate.
    assert actual == [
        (doc_id, overs, 6 * overs, 0, 6 * overs - 1, None)
        for doc_id in chases
        for overs in range(5, 9)
    ]


@pytest.mark.parametrize(
    ("query", "side", "known", "columns"),
    [
        (
            learned.win_probability_model,
            1,
            "over_no <= 11",
            ("doc_id", "over_no", "probability"),
        ),
        (learned.innings_total_forecast, 0, "true", ("doc_id", "forecast")),
    ],
)
def test_future_overs_and_winners_do_not_leak_into_predictions(
    spark, data_root, tmp_path, query, side, known, columns
):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(data_dir, "match_docs")
    held_out_ids = {doc["doc_id"] for doc in read_held_out_matches(data_dir)}
    for doc in docs:
        if doc["doc_id"] in held_out_ids and get_nested(doc, "info.outcome.winner"):
            doc["info"]["outcome"]["winner"] = doc["innings"][1]["team"]
            for over in doc["innings"][side]["overs"][10:]:
                over["deliveries"] = [make_delivery(6, out="run out")] * 6
    original_df = query(spark, data_dir)
    perturbed_df = query(spark, write_tables(tmp_path, match_docs=docs))
    assert collect_sorted_rows(original_df) != collect_sorted_rows(perturbed_df)
    assert np.allclose(
        collect_sorted_rows(original_df.where(known), *columns),
        collect_sorted_rows(perturbed_df.where(known), *columns),
    )


def test_forecasts_start_from_score_after_ten_overs(spark, odd_data):
    expected = [
        (
            doc["doc_id"],
            *compute_innings_score(first_innings, 10),
            compute_innings_score(first_innings)[0],
        )
        for doc in read_held_out_matches(odd_data)
        if len(get_nested(first_innings := doc["innings"][0], "overs") or []) > 10
    ]
    actual = collect_sorted_rows(learned.innings_total_forecast(spark, odd_data))
    assert expected and [row[:-1] for row in actual] == sorted(expected)
    assert all(forecast >= runs for _, runs, _, _, forecast in actual)


@pytest.mark.parametrize(
    ("query", "loss", "share_of_baseline"),
    [
        (
            learned.win_probability_model,
            "avg(pow(probability - int(chase_won), 2))",
            0.70,
        ),
        (
            learned.innings_total_forecast,
            "sqrt(avg(pow(forecast - final_total, 2)))",
            0.75,
        ),
        (
            learned.boundary_chance_model,
            "-sum(boundaries * ln(probability) + (balls - boundaries) * ln(1 - probability)) / sum(balls)",
            0.99,
        ),
        (learned.rain_par_scores, "avg(int((runs > par_score) != chase_won))", 0.95),
    ],
    ids=["win probability", "innings total", "boundary chance", "par scores"],
)
def test_model_beats_baseline_on_held_out_matches(
    spark, large_data, tmp_path, query, loss, share_of_baseline
):
    measured_loss = query(spark, large_data, str(tmp_path)).selectExpr(loss).first()[0]
    evaluation = load_evaluation(spark, str(tmp_path))
    assert evaluation["model"] == pytest.approx(measured_loss)
    assert measured_loss <= share_of_baseline * evaluation["baseline"]


def test_boundary_model_scores_all_held_out_matchups_without_label_leakage(
    spark, odd_data, tmp_path
):
    events = [
        event
        for event in read_valid_batting_events(odd_data)
        if event["bowler"] is not None
    ]
    train_events, held_out_events = (
        [event for event in events if (event["event_time"].year >= 2025) == is_held_out]
        for is_held_out in (False, True)
    )
    predictions = collect_sorted_rows(learned.boundary_chance_model(spark, odd_data))
    balls_by_matchup = Counter()
    for batsman, bowler, _, count, _, probability in predictions:
        balls_by_matchup[batsman, bowler] += count
        assert 0 < probability < 1
    assert held_out_events and balls_by_matchup == Counter(
        (event["batsman"], event["bowler"]) for event in held_out_events
    )
    assert sum(row[4] for row in predictions) == sum(
        event["runs_batter"] in (4, 6) for event in held_out_events
    )
    all_sixes_dir = write_tables(
        tmp_path,
        ball_events=train_events
        + [event | {"runs_batter": 6} for event in held_out_events],
    )
    perturbed_predictions = collect_sorted_rows(
        learned.boundary_chance_model(spark, all_sixes_dir)
    )
    assert [row[-1] for row in perturbed_predictions] == pytest.approx(
        [row[-1] for row in predictions], rel=1e-12
    )


def test_unusual_passage_model_ranks_injected_collapse_first_and_scoreless_finish_in_top_ten(
    spark, data_root, tmp_path
):
    normal_overs = [[make_delivery(runs) for runs in (0, 1, 4, 0, 1, 2)]] * 8
    collapse_overs = [[make_delivery(6), make_delivery(0, out="bowled")] * 3] * 2
    scoreless_overs = [[make_delivery(0)] * 6] * 2
    anomalous_doc = make_document(
        -1,
        make_innings("Reds", *normal_overs, *collapse_overs, *normal_overs),
        make_innings("Blues", *normal_overs, *normal_overs, *scoreless_overs),
    )
    incomplete_docs = [
        {"doc_id": -2},
        make_document(-3, None, {"overs": [None, {"deliveries": [None]}]}),
    ]
    docs = [
        *read_table(data_root / "sf0.01", "match_docs"),
        anomalous_doc,
        *incomplete_docs,
    ]
    model_dir = str(tmp_path / "model")
    report_df = learned.unusual_passage_model(
        spark, write_tables(tmp_path / "data", match_docs=docs), model_dir
    )
    actual = collect_sorted_rows(
        report_df,
        "place",
        "doc_id",
        "first_over",
        "last_over",
        "outcomes",
        "excess_of",
        "seen",
    )
    assert actual[0][:5] == (1, -1, 8, 9, "6W6W6W 6W6W6W")
    assert (-1, 16, 17, "...... ......", "dots", 12) in [row[1:] for row in actual[:10]]
    assert [row[0] for row in actual] == list(range(1, len(actual) + 1))
    assert [row[1] for row in actual[:100]].count(-1) == 2
    doc_ids_with_deliveries = {
        doc["doc_id"]
        for doc in docs
        for innings in doc.get("innings") or []
        if any(get_deliveries(innings))
    }
    assert {row[1] for row in actual} >= doc_ids_with_deliveries
    evaluation = load_evaluation(spark, model_dir)
    assert evaluation["model"] < evaluation["baseline"]
