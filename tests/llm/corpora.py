"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebox.sources.scratch import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  two\tTHREE\r\nfour\x0bfive\x0csix ",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "Élan élan ÉLAN İ ẞ",
    "日本語のテキスト、句読点。",
    "🙂 \U0001f9d1\u200d\U0001f680 e\u0301 \ufeff\ufffd",
    "nul\x00inside a\x00 a",
    "▁marked ▁▁twice <s> <unk> <0x41> <|endoftext|>",
    "x" * 5_000,
    "again " * 400,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in words_of(text)]


def generate_words(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate reproducible random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def replace_words(words: Sequence[str], *positions: int, mark: str = "x") -> list[str]:
    """Return a copy of `words` with `mark` appended to the words at `positions`."""
    return [f"{word}{mark}" if i in positions else word for i, word in enumerate(words)]


def make_documents_df(spark: SparkSession, texts: Mapping | Iterable) -> DataFrame:
    """Build a three-partition `doc_id, text` DataFrame from strings or word lists, keyed by ID or numbered from 0."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_df_from_pairs(spark, pairs)


def make_documents_df_from_pairs(
    spark: SparkSession, pairs: Iterable[tuple]
) -> DataFrame:
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def make_labels_df(
    spark: SparkSession, pairs: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return create_small_df(spark, pairs, f"doc_id long, label {label_type}")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "row", "odd.name")})


def query_sql(statement: str, **tables: Path) -> pa.Table:
    """Run DuckDB SQL on Parquet files."""
    with duckdb.connect() as connection:
        for name, path in tables.items():
            connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
