"""Load corpus tables and labels from a data directory, and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from scorebox.sources.datasets import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

LOW_QUALITY = "low_quality"
# Target fraction of training tokens per domain.
MIX_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.02}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def load_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the `quality` or `toxic` column of the labels table as `doc_id, label`."""
    return read(spark, data_dir, "labels").select("doc_id", col(name).alias("label"))


def build_domain_labels(documents: DataFrame, quality: DataFrame) -> DataFrame:
    """Return `doc_id, label`, using the language for documents labelled good and `LOW_QUALITY` for bad ones."""
    domain = when(col("label") == 0, LOW_QUALITY).when(col("label") != 0, col("lang"))
    return (
        documents.select("doc_id", "lang")
        .distinct()
        .join(quality, "doc_id")
        .select("doc_id", domain.alias("label"))
    )


def assign_fold(n_folds: int) -> Column:
    """Return each document's zero-based fold: the CRC-32 of its id as a string, modulo `n_folds`."""
    return crc32(col("doc_id").cast("string")) % n_folds


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(tokenizer_dir, name)
