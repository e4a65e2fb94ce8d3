"""Cricket, statistics and date column functions, checked against worked examples."""

import pytest
from pyspark.sql.functions import lit

from scorebox.functions import cricket, statistics
from scorebox.functions.columns import to_utc_date
from scorebox.session import overrides
from scorebox.sources.scratch import create_small_df
from tests.builders import START_TIME, timestamp_at


def evaluate(spark, expression, schema: str, *rows: tuple) -> list:
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def test_legal_delivery_requires_zero_wides_and_no_balls(spark):
    extras = [(0, 0), (1, 0), (0, 1), (None, 0), (0, None)]
    assert evaluate(
        spark,
        cricket.legal_delivery_flag(),
        "extras_wides int, extras_no_balls int",
        *extras
    ) == [1, 0, 0, 0, 0]


def test_match_phase_changes_after_sixth_and_sixteenth_overs(spark):
    phases = evaluate(
        spark, cricket.match_phase(), "over int", *zip((-1, 5, 6, 15, 16, None))
    )
    assert phases == ["Powerplay"] * 2 + ["Middle Overs"] * 2 + ["Death Overs"] * 2


def test_overs_notation_shows_completed_overs_and_balls(spark):
    ball_counts = list(zip((1, 5, 6, 7, 15, 43)))
    assert evaluate(
        spark, cricket.overs_notation("balls"), "balls long", *ball_counts
    ) == [0.1, 0.5, 1.0, 1.1, 2.3, 7.1]
    assert evaluate(
        spark, cricket.overs_notation("balls", 5), "balls long", *ball_counts
    ) == [0.1, 1.0, 1.1, 1.2, 3.0, 8.3]


@pytest.mark.parametrize(
    ("runs", "balls", "per", "rate"),
    [
        (57, 23, 100, 247.83),
        (13, 15, 6, 5.2),
        (57, 24, 6, 14.25),
        (1, 48, 6, 0.13),
        (4, 0, 6, None),
        (None, 6, 6, None),
    ],
)
def test_published_rate_rounds_half_up_and_is_null_for_zero_balls(
    spark, runs, balls, per, rate
):
    rate_col = cricket.published_rate("runs", "balls", per)
    assert evaluate(spark, rate_col, "runs long, balls long", (runs, balls)) == [rate]


def test_outlier_threshold_is_inclusive_two_sided_and_uses_rounded_z_score(spark):
    outlier_flags = evaluate(
        spark,
        statistics.is_outlier("z"),
        "z double",
        *zip((1.994, 1.995, -1.995, 2.0, None))
    )
    assert outlier_flags == [False, True, True, True, False]


def test_constant_values_have_zero_stddev_and_null_z_score(spark):
    stddev_df = (
        spark.range(0, 1001, 1, 7)
        .select(lit(133.33).alias("rate"))
        .agg(statistics.sample_stddev("rate"))
    )
    assert stddev_df.first()[0] == 0
    assert evaluate(
        spark,
        statistics.z_score("x", "x", "spread"),
        "x double, spread double",
        (1.0, 0.0),
    ) == [None]


def test_to_utc_date_ignores_session_time_zone(spark):
    with overrides(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert evaluate(
            spark, to_utc_date("time"), "time timestamp", (timestamp_at(11 * 3600),)
        ) == [START_TIME.date()]
