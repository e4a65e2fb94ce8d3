"""Pipeline that turns raw documents into token ids for a filtered, deduplicated and balanced training corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the labels, and processes
the full output of the previous stage. All stages but the last return the `documents` columns. Null text is treated as
empty and yields no tokens, rows with the same id collapse to one during near-duplicate removal, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from scorebox.functions.columns import evaluate_once
from scorebox.llm import (
    domains,
    inputs,
    jaccard_join,
    mixing,
    passages,
    pieces,
    toxicity,
)
from scorebox.llm.batches import set_default_arrow_batch_size
from scorebox.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop documents with a probability above 0.5. Drops nothing without labels."""
    set_default_arrow_batch_size(spark)
    model = toxicity.fit(docs, inputs.load_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs.select(DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the smallest id in each cluster."""
    set_default_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), words=5, percent=80
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and drop documents this leaves empty."""
    set_default_arrow_batch_size(spark)
    deduped_df = passages.remove_repeats(docs.select(DOCUMENT_COLUMNS))
    has_removals = col("removed_words") > 0
    n_chars = when(has_removals, length("text")).otherwise(col("n_chars"))
    return (
        deduped_df.withColumn("n_chars", evaluate_once(n_chars))
        .where(~has_removals | (col("n_chars") > 0))
        .select(DOCUMENT_COLUMNS)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains to their target weights. Never upsamples, as that would reintroduce duplicates."""
    model = domains.fit(
        docs,
        inputs.build_domain_labels(docs, inputs.load_labels(spark, sf_dir, "quality")),
    )
    rates = mixing.fit_rates(
        domains.memberships(docs, model), inputs.MIX_WEIGHTS, max_rate=1.0
    )
    return mixing.resample(docs.select(DOCUMENT_COLUMNS), rates)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `doc_id, ids, starts, ends, n_tokens`. Byte offsets refer to the deduplicated text."""
    set_default_arrow_batch_size(spark)
    model = pieces.PieceModel.load(inputs.resolve_tokenizer_path(inputs.PIECE_MODEL))
    return pieces.encode(docs, model).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = inputs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
