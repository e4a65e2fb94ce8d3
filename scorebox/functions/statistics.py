"""Statistical expressions: standard deviation, z-scores, the logistic function and squared distance."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, stddev_samp, try_divide

from scorebox.functions.columns import ColumnOrName, sum_columns, column

Z_THRESHOLD = 2.0


def sample_stddev(value: ColumnOrName) -> Column:
    """Aggregate to the sample standard deviation: null for a single value, exactly 0 if all values are equal.

    Merging partial moments of equal values can leave a floating-point error of 1e-16, which would look like variance.
    """
    return stddev_samp(value) * (F.max(value) > F.min(value)).cast("int")


def z_score(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the number of standard deviations from the mean, or null if `stddev` is 0 or null."""
    return try_divide(column(value) - column(mean), column(stddev))


def is_outlier(z: ColumnOrName, threshold: float = Z_THRESHOLD) -> Column:
    """Return true if the absolute z-score, rounded to two decimals, is at least `threshold`. Never null."""
    return coalesce(F.abs(F.round(z, 2)) >= threshold, lit(False))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def squared_distance(left: Sequence[Column], right: Sequence[Column | float]) -> Column:
    """Return the squared Euclidean distance between two points given by their coordinates."""
    return sum_columns((a - b) * (a - b) for a, b in zip(left, right, strict=True))
