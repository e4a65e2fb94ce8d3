"""Generic column expression helpers with no cricket-specific logic."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lit,
    nullif,
    reverse,
    struct,
    transform,
    unix_seconds,
)

ColumnOrName = Column | str

SECONDS_PER_DAY = 86_400


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def empty_to_null(value: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(column(value), lit(""))


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true if none of the values is null."""
    return reduce(and_, (column(value).isNotNull() for value in values))


def alias_columns(cols_by_alias: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column(value).alias(name) for name, value in cols_by_alias.items()]


def explode_variants(*variants: Mapping[str, ColumnOrName]) -> Column:
    """Explode each row into one row per variant, so a single scan can feed several groupings."""
    return inline(array(*(struct(*alias_columns(variant)) for variant in variants)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator to prevent re-evaluation.

    Predicate pushdown moves filters below a projection by inlining its expressions, but cannot do so for a generator.
    Selecting an expensive expression this way stops downstream filters from evaluating it again.
    """
    return explode(array(value))


def size_or_zero(array_col: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return or_zero(array_size(array_col))


def array_sum(
    array_col: ColumnOrName, value_fn: Callable[[Column], Column] = column
) -> Column:
    """Sum `value_fn` over the array elements as a long. Null values and null arrays count as 0."""
    zero = lit(0).cast("long")
    return or_zero(
        aggregate(array_col, zero, lambda acc, x: acc + or_zero(value_fn(x)))
    )


def array_sum_double(
    array_col: ColumnOrName, value_fn: Callable[[Column], Column] = column
) -> Column:
    """Sum `value_fn` over the array elements as a double."""
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + value_fn(x))


def array_count_if(
    array_col: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that satisfy `predicate`."""
    return size_or_zero(F.filter(array_col, lambda x: predicate(x))).cast("long")


def take_last(array_col: Column, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(array_col), 1, count))


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(lambda acc, x: acc + x, cols)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
