"""Domain classification of text, using the posteriors of a multinomial naive Bayes model over hashed words.

Training and scoring use DataFrame functions only.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    lit,
    log,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from scorebox.functions.columns import let, array_sum_double
from scorebox.llm.steps import sample_labelled_documents, stores_result
from scorebox.llm.text import WORD_PATTERN

# Together these limit the broadcast model to 64 MB.
BUCKETS = 1 << 17
MAX_DOMAINS = 64
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Per-domain log priors and a `bucket, log_likelihoods` DataFrame whose arrays use the same domain order."""

    log_priors: dict[str, float]
    words: DataFrame


def _word_buckets(documents: DataFrame, key_col: str) -> DataFrame:
    """Return one row of `key_col` and hash `bucket` per word. A text with no words gets one row with a null bucket."""
    words_df = documents.select(
        key_col,
        explode_outer(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("word"),
    )
    return words_df.select(
        key_col,
        when(col("word").isNotNull(), pmod(xxhash64("word"), BUCKETS)).alias("bucket"),
    )


@stores_result
def _count_words(examples: DataFrame, domains: list[str]) -> DataFrame:
    counts = array(*(count_if(col("label") == domain) for domain in domains)).cast(
        "array<long>"
    )
    return (
        _word_buckets(examples, "label")
        .dropna()
        .groupBy("bucket")
        .agg(counts.alias("counts"))
    )


def fit(
    documents: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> DomainModel:
    """Train on at most `max_examples` documents. `labels_df` has `doc_id, label`, where the label is a domain name."""
    examples = sample_labelled_documents(
        documents, labels_df.select("doc_id", col("label").cast("string")), max_examples
    )
    doc_counts = dict(sorted(examples.groupBy("label").count().take(MAX_DOMAINS + 1)))
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")
    word_counts_df = _count_words(examples, list(doc_counts))
    smoothed_counts = [col("counts")[i] + _SMOOTHING for i in range(len(doc_counts))]
    totals = (
        word_counts_df.agg(array(*map(F.sum, smoothed_counts))).first()[0]
        if doc_counts
        else []
    )
    log_likelihoods = array(
        *(
            log(count / total)
            for count, total in zip(smoothed_counts, totals, strict=True)
        )
    )
    log_priors = {
        domain: math.log(count / sum(doc_counts.values()))
        for domain, count in doc_counts.items()
    }
    return DomainModel(
        log_priors,
        word_counts_df.select(
            "bucket", log_likelihoods.cast("array<double>").alias("log_likelihoods")
        ),
    )


def _softmax(scores: Column) -> Column:
    exp_scores = let(
        scores, lambda logits: transform(logits, lambda x: exp(x - array_max(logits)))
    )
    return let(
        exp_scores,
        lambda weights: transform(weights, lambda x: x / array_sum_double(weights)),
    )


@stores_result
def memberships(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Return `doc_id, n_tokens, posteriors`: each document's total word count and a map from domain to probability.

    Words aren't independent, so the summed log likelihood is divided by the square root of the word count; otherwise
    even mixed-domain text would be assigned entirely to one domain. Null or empty text gets the priors. Rows with the
    same id, including a null id, count as one document. A model fitted without labels produces empty maps.
    """
    words_df = _word_buckets(documents, "doc_id").join(
        broadcast(model.words), "bucket", "left"
    )
    n_tokens = F.count("bucket")
    scores = [
        log_prior
        + coalesce(
            try_divide(F.sum(col("log_likelihoods")[i]), sqrt(n_tokens)), lit(0.0)
        )
        for i, log_prior in enumerate(model.log_priors.values())
    ]
    domain_names = array(*map(lit, model.log_priors)).cast("array<string>")
    posteriors = map_from_arrays(
        domain_names, _softmax(array(*scores).cast("array<double>"))
    )
    return words_df.groupBy("doc_id").agg(
        n_tokens.alias("n_tokens"), posteriors.alias("posteriors")
    )
