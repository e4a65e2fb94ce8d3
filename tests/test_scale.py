"""Test optimizations for large and skewed data: hot key splitting, column pruning and pre-shuffle reduction."""

import random
from collections import defaultdict
from itertools import accumulate
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from scorebox.functions import joins
from scorebox.functions.joins import lookup
from scorebox.operators import events, gold, outliers, ranking
from scorebox.operators.ordered import BLOCK_COLUMN, OrderedGroups, number_rows
from scorebox.plans import incremental
from scorebox.plans.medallion import refresh_silver
from scorebox.queries import matches, medallion
from scorebox.session import overrides
from scorebox.sources import catalog, datasets, scratch
from scorebox.sources.layout import Layout
from scorebox.sources.scratch import create_small_df
from scorebox.streaming.ingest import BronzeIngest
from tests.builders import (
    make_event,
    make_df,
    make_message,
    make_record,
    collect_sorted_rows,
    write_tables,
)

SMALL_PARTITION_SPLIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, like large ones."""
    with overrides(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.usefixtures("many_blocks")
def test_running_aggregates_span_blocks_of_hot_key(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(("hot", "hot", "hot", None, "", "cold")),
            step,
            rng.randrange(-9, 9),
        )
        for step in range(48)
    ]
    groups = OrderedGroups.of(
        create_small_df(spark, rows, "key string, step int, value int"),
        ["key"],
        ["step"],
    )
    aggregates = (
        groups.with_running_sums(total=col("value"))
        .with_earlier_max("best", "value")
        .with_rank("place")
    )
    values_by_key, expected = defaultdict(list), []
    for key, step, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (
                step,
                sum(preceding) + value,
                max(preceding, default=None),
                len(preceding) + 1,
                preceding[-10:],
            )
        )
        preceding.append(value)
    result_df = aggregates.with_previous("form", "value", 10).result()
    assert (
        collect_sorted_rows(result_df, "step", "total", "best", "place", "form")
        == expected
    )
    assert groups.rows.where("key = 'hot'").select(BLOCK_COLUMN).distinct().count() >= 4


@pytest.mark.usefixtures("many_blocks")
def test_rows_are_numbered_across_blocks(spark):
    squares_df = spark.range(100).selectExpr("(100 - id) * (100 - id) AS square")
    expected = list(enumerate(accumulate(range(1, 200, 2)), 1))
    assert (
        collect_sorted_rows(number_rows(squares_df, ["square"], "position")) == expected
    )


@pytest.mark.usefixtures("many_blocks")
def test_medians_are_exact_across_blocks(spark):
    rates_by_role = {
        "Batting": [1.0, 2.0, 2.0, 5.0, 7.5, 90.0],
        "Bowling": [3.0, 4.0, 4.0, 6.0, 9.0],
    }
    rows = [(role, rate) for role, rates in rates_by_role.items() for rate in rates]
    performances_df = create_small_df(spark, rows, "metric_type string, rate double")
    result_df = outliers.detect_mad_outliers(performances_df, threshold=0)
    assert collect_sorted_rows(
        result_df, "metric_type", "median_rate", "median_deviation"
    ) == [
        (role, median(rates), median(abs(rate - median(rates)) for rate in rates))
        for role, rates in rates_by_role.items()
        for _ in rates
    ]


def test_lookup_uses_skew_join_for_hot_key(spark, plan_of):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id % 997) AS key", "rand(1) AS value"
    )
    with overrides(
        spark, SMALL_PARTITION_SPLIT_SETTINGS | {"spark.sql.shuffle.partitions": 32}
    ):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


@pytest.mark.parametrize("words", [1, 2**20])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_prefiltered_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words, how
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(900).selectExpr(
        "string(nullif(id % 7, 0)) AS name", "int(nullif(id % 50, 0)) AS ball", "id"
    )
    keys_df = df.where("id % 350 < 30").selectExpr("name", "bigint(ball) AS ball")
    join_keys = ["name", "ball"]
    assert collect_sorted_rows(
        joins.sift(df, keys_df, join_keys, how)
    ) == collect_sorted_rows(lookup(df, keys_df, join_keys, how))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_prefiltered_join_scans_keys_once_and_handles_null_empty_and_duplicate_keys(
    spark, plan_of, how
):
    df = create_small_df(
        spark, [(name,) for name in (None, "", "7", "7", "007")], "name string"
    )
    keys_df = scratch.materialize(
        create_small_df(spark, [(None,), ("7",), ("7",)], "name string")
    )
    filtered_df = joins.sift(df, keys_df, ["name"], how)
    actual = sorted((name for (name,) in filtered_df.collect()), key=str)
    assert actual == {"left_semi": ["7", "7", None], "left_anti": ["", "007"]}[how]
    assert (
        plan_of(filtered_df).partition("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )


def test_unchanged_deliveries_are_read_without_shuffle(spark, tmp_path):
    paths = str(tmp_path / "current"), str(tmp_path / "quarantine")
    incremental.upsert_deliveries(
        make_df(spark, [make_event(ball=ball) for ball in range(100)]),
        *paths,
        "history",
    )
    table = incremental.upsert_deliveries(
        make_df(spark, [make_event(4, seconds=9)]), *paths, "correction"
    )
    with overrides(
        spark,
        SMALL_PARTITION_SPLIT_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        rows = table.read().select("runs_total", spark_partition_id()).collect()
    assert sorted(runs for runs, _ in rows) == [1] * 99 + [4]
    assert len({partition_id for runs, partition_id in rows if runs == 1}) == 1


def test_batch_write_splits_only_skewed_match_across_tasks(spark, tmp_path):
    numbered_df = (
        make_df(spark, [make_event()])
        .withColumn("ball", explode(sequence(lit(1), lit(30_000))))
        .repartition(8)
    )
    balls_df = numbered_df.withColumn(
        "match_id", when(col("ball") <= 20, "small").otherwise("hot")
    )
    with overrides(spark, SMALL_PARTITION_SPLIT_SETTINGS):
        catalog.silver(spark, str(tmp_path)).overwrite(events.to_silver(balls_df))
    hot_file_count, small_file_count = (
        len(list(tmp_path.glob(f"match_id={match_id}/*/*.parquet")))
        for match_id in ("hot", "small")
    )
    assert hot_file_count > 1 and small_file_count == 1


def test_sorted_write_scales_task_count_with_input_size(spark, tmp_path):
    source = str(tmp_path / "source")
    target = tmp_path / "sorted"
    df = spark.range(500_000, numPartitions=4).selectExpr(
        "sha2(string(id), 256) AS name"
    )
    df.write.parquet(source, compression="none")
    with overrides(spark, {"spark.sql.files.minPartitionNum": 1}):
        Layout(("name",)).save(spark.read.parquet(source), str(target), "overwrite")
    row_counts = [pq.read_metadata(file).num_rows for file in target.glob("*.parquet")]
    assert sum(row_counts) == 500_000 and max(row_counts) <= 250_000


def test_large_compacted_file_is_splittable_by_row_group(spark, tmp_path):
    balls_df = (
        make_df(spark, [make_event()])
        .drop("ball")
        .crossJoin(spark.range(1_200_000, numPartitions=1).toDF("ball"))
    )
    table = catalog.bronze(spark, str(tmp_path / "bronze"), partitioned=False)
    table.commit(events.to_bronze(balls_df).coalesce(1), "history").compact()
    footers = [
        pq.read_metadata(file)
        for file in tmp_path.glob("bronze/_batches/compacted-*/*.parquet")
    ]
    row_counts = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_counts) == 1_200_000 and max(row_counts) <= 600_000


def test_streaming_write_splits_only_skewed_match_across_tasks(spark, tmp_path):
    records = [
        make_record(
            ball, make_message(match_id="small" if ball < 20 else "hot", ball=ball)
        )
        for ball in range(20_000)
    ]
    topic = datasets.feed(write_tables(tmp_path / "data", feed_records=records))
    bronze_path = tmp_path / "bronze"
    with overrides(spark, SMALL_PARTITION_SPLIT_SETTINGS):
        BronzeIngest(spark, str(bronze_path)).catch_up(
            topic, str(tmp_path / "checkpoint")
        )
    hot_file_count, small_file_count = (
        len(list(bronze_path.glob(f"match_id={match_id}/*/*.parquet")))
        for match_id in ("hot", "small")
    )
    assert hot_file_count > 1 and small_file_count == 1


def test_gold_prunes_columns_and_shuffles_once(spark, odd_data, plan_of):
    plan = plan_of(
        gold.build(
            events.to_silver(datasets.ball_events(spark, odd_data)), "player_stats"
        )
    )
    assert "ReadSchema: struct<match_id:string,batsman:string,runs_batter:int>" in plan
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan
    assert "ReadSchema: struct<over:int>" in plan_of(
        medallion.phase_distribution(spark, odd_data)
    )


def test_rankings_push_down_filter_and_limit_before_shuffle(spark, odd_data, plan_of):
    plan = plan_of(ranking.top_batsmen(medallion.gold_player_stats(spark, odd_data)))
    assert "GreaterThanOrEqual(balls_faced,10)" in plan
    assert "WindowGroupLimit" in plan and "5, Partial" in plan


def test_scorecard_prunes_unused_nested_delivery_fields(spark, odd_data, plan_of):
    plan = plan_of(matches.bowling_scorecard(spark, odd_data))
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "bowler" in read_schema and not any(
        field in read_schema for field in ("non_striker", "fielders", "registry")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "step")
