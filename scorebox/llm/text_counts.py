"""Word, symbol and repetition counts for a text, computed with array expressions to avoid a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from scorebox.functions.columns import let, alias_columns, evaluate_once, array_sum
from scorebox.llm.text import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once."""

    def find_duplicates(sorted_windows: Column) -> Column:
        def matches_at(entry: Column, i: Column) -> Column:
            return entry["words"] == get(sorted_windows, i)["words"]

        return F.filter(
            sorted_windows,
            lambda entry, i: matches_at(entry, i - 1) | matches_at(entry, i + 1),
        )

    indexed_windows = transform(
        windows, lambda words, i: struct(words.alias("words"), i.alias("start"))
    )
    return sort_array(let(sort_array(indexed_windows), find_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    return array_sum(
        transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window. Most texts have no repeats and skip the sort."""

    def build_window(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def count_repeats(windows: Column) -> Column:
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats, let(_repeated_window_starts(windows), _count_covered_words)
        ).otherwise(0)

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)
    return when(size(words) > REPEAT_WINDOW, let(windows, count_repeats)).otherwise(0)


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return struct(
        *alias_columns({name: counts[name].cast("long") for name in COUNT_COLUMNS})
    )


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and `base_failed` for each row's full text. A null text gets zero counts and fails.

    `word_chars` counts code points within words, `n_lines` non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts words covered by an eight-word window that occurs more than once.
    A text fails the base rules if it has fewer than 20 words, or if over 30% of its words are in such windows.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        words,
        lambda bound_words: let(
            lines,
            lambda bound_lines: _build_counts_struct(text, bound_words, bound_lines),
        ),
    )
    counts_df = documents.drop(*COUNT_COLUMNS).select(
        struct("*").alias("row"), evaluate_once(counts).alias("counts")
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    too_short = col("n_words") < MIN_WORDS
    return counts_df.select("row.*", "counts.*").withColumn(
        "base_failed", too_short | too_repetitive
    )
