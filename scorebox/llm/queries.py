"""Queries that run each corpus operator on a full table in a data directory, with DuckDB SQL equivalents where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
)

from scorebox.llm import (
    domains,
    exact_search,
    inputs,
    jaccard_join,
    line_quality,
    mixing,
    passages,
    pieces,
    quality_rules,
    text_counts,
    token_counts,
    toxicity,
)
from scorebox.sources.scratch import materialize


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count for the target mixture weights."""
    documents = inputs.read(spark, data_dir, "documents")
    model = domains.fit(
        documents,
        inputs.build_domain_labels(
            documents, inputs.load_labels(spark, data_dir, "quality")
        ),
    )
    return mixing.draw_copies(
        mixing.fit_rates(domains.memberships(documents, model), inputs.MIX_WEIGHTS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold (one of five)."""
    documents = inputs.read(spark, data_dir, "documents")
    held_out = inputs.assign_fold(5) == 0
    model = toxicity.fit(
        documents, inputs.load_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's total and per-line token counts."""
    vocabulary = token_counts.Vocabulary(
        inputs.resolve_tokenizer_path(inputs.BYTE_VOCABULARY, tokenizer_dir)
    )
    documents = inputs.read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens_by_line(documents, vocabulary).drop("text")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_inner_product(q.v[1:len(c.v)], c.v[1:len(q.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every fiftieth embedding by quantized inner product, excluding self-matches."""
    vectors = exact_search.quantize_vectors(
        inputs.read(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbors = exact_search.top_k(
        vectors.where(col("id") % 50 == 0), vectors, k=5, skip_own_id=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), postings AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3]) FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM worded WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(s) AS n FROM worded LEFT JOIN postings USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM postings x JOIN postings y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% or higher Jaccard similarity on four-word shingles."""
    return jaccard_join.groups(
        inputs.read(spark, data_dir, "documents"), words=4, percent=85
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece count, digests of its ids and decoded text, and number of source bytes spanned."""
    model = pieces.PieceModel.load(
        inputs.resolve_tokenizer_path(inputs.PIECE_MODEL, tokenizer_dir)
    )
    return pieces.encode(inputs.read(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(pieces.decode("ids", model), 256).alias("decoded_sha256"),
        coalesce(array_max("ends") - array_min("starts"), lit(0))
        .cast("long")
        .alias("source_bytes"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and count bad lines, training without the labels of the `held_out` fold (one of three)."""
    documents = inputs.read(spark, data_dir, "documents")
    held_out = inputs.assign_fold(3) == 1
    model = line_quality.fit(
        documents, inputs.load_labels(spark, data_dir, "quality").where(~held_out)
    )
    n_bad_lines = size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "n_bad_lines"
    )
    scored = line_quality.score(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", n_bad_lines
    )


TEXT_COUNTS_SQL = r"""
WITH parts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w, len(regexp_extract_all(t, '[#*$%&|<>]')) AS symbols,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 6)) AS i, unnest([w[i:i + 7] FOR i IN range(1, len(w) - 6)]) AS run
    FROM parts
), repeated AS (
    SELECT doc_id, count(DISTINCT i + step) AS n
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(list_sum([length(word) FOR word IN w]), 0)::BIGINT AS word_chars,
       symbols AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN repeated USING (doc_id)
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and its language's calibrated cutoffs."""
    doc_counts = text_counts.with_text_counts(inputs.read(spark, data_dir, "documents"))
    doc_counts = materialize(
        doc_counts.select("doc_id", "lang", *text_counts.COUNT_COLUMNS, "base_failed")
    )
    cutoffs = quality_rules.calibrate(
        doc_counts, inputs.load_labels(spark, data_dir, "quality"), "lang"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rule_results = quality_rules.apply_cutoffs(doc_counts, cutoffs, "lang")
    return rule_results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report what was removed."""
    return passages.remove_repeats(
        inputs.read(spark, data_dir, "documents").select("doc_id", "text")
    )
