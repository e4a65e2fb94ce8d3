"""Tests for the intermediate tables stored between job steps."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from scorebox.llm.steps import stored, stores_result
from scorebox.session import overrides
from tests.builders import collect_sorted_rows


def list_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_small_table_is_stored_in_one_file(spark):
    stored_df = stored(spark.range(0, 1_000, numPartitions=16))
    assert (len(list_input_files(stored_df)), stored_df.count()) == (1, 1_000)


def test_large_table_file_count_matches_default_parallelism(spark):
    input_df = spark.range(0, 200_000, numPartitions=16).select(
        "id", xxhash64("id").alias("noise")
    )
    with overrides(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        stored_df = stored(input_df)
    assert len(list_input_files(stored_df)) == spark.sparkContext.defaultParallelism
    assert stored_df.count() == stored_df.distinct().count() == 200_000


def test_result_is_readable_after_intermediate_files_are_deleted(spark):
    intermediate_files = []

    @stores_result
    def double_ids(df: DataFrame) -> DataFrame:
        intermediate_df = stored(df)
        intermediate_files.extend(list_input_files(intermediate_df))
        return intermediate_df.selectExpr("2 * id AS id")

    assert collect_sorted_rows(double_ids(spark.range(3))) == [(0,), (2,), (4,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
