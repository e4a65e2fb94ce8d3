"""Point-in-time filtering of web captures against the blocklists and allowlists in effect at fetch time.

Domain ownership changes, so a current list can misclassify an old crawl. Lists are instead stored as dated entries
and converted to validity intervals, and each capture is joined to those active on its UTC date. A pattern is a host
with an optional path; it also matches subdomains and everything under that path. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    when,
)

from scorebox.functions.columns import evaluate_once, or_zero, to_utc_date
from scorebox.llm.steps import join_null_safe, broadcast_if_small, stores_result

# In ascending priority, to break ties between a pattern's entries on the same day.
ACTIONS = ("block", "allow", "remove")

# Optional scheme and user, the host (group 1), optional port, the path (group 2).
_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::[^/?#]*)?([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")


def _parts(url: Column) -> Column:
    """Parse a URL into lowercase host `labels` and decoded, normalized path `segments`. An IP address is one label."""
    url = regexp_replace(trim(url), r"[\t\r\n]", "")
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        split(host, r"\.")
    )
    path = regexp_extract(url, _URL_PATTERN, 2)
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    raw_segments = F.filter(
        split(decoded_path, "/"), lambda segment: ~segment.isin("", ".")
    )
    resolved_segments = aggregate(
        raw_segments, array().cast("array<string>"), resolve_segment
    )
    segments = when(decoded_path.contains(".."), resolved_segments).otherwise(
        raw_segments
    )
    return struct(array_remove(labels, "").alias("labels"), segments.alias("segments"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


@stores_result
def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build `list_name, pattern, action, valid_from, valid_to, n_labels, n_segments` from dated list entries.

    An entry is `list_name, pattern, action, dated, expires`, with an action from `ACTIONS`. It is valid from its date
    until it expires or a later entry for the same list and pattern supersedes it; `valid_to` is exclusive, and null
    if neither happens. Patterns are normalized like URLs. Entries are deduplicated, keeping the latest expiry. Those
    missing a host, a date or a known action are ignored. A null `list_name` is treated as a list of its own.
    """
    parsed_df = entries.select(
        "list_name",
        evaluate_once(_parts(col("pattern"))).alias("parts"),
        array_position(lit(list(ACTIONS)), col("action")).cast("int").alias("strength"),
        col("dated").cast("date"),
        col("expires").cast("date"),
    ).where("size(parts.labels) > 0 AND strength > 0 AND dated IS NOT NULL")
    top_priority_entry = F.max(
        struct("strength", col("expires").isNull(), "expires")
    ).alias("entry")
    daily_entries = parsed_df.groupBy("list_name", "parts", "dated").agg(
        top_priority_entry
    )
    next_entry_date = lead("dated").over(
        Window.partitionBy("list_name", "parts").orderBy("dated")
    )
    intervals = daily_entries.select(
        "list_name",
        _build_pattern(col("parts.labels"), col("parts.segments")).alias("pattern"),
        element_at(lit(list(ACTIONS)), col("entry.strength")).alias("action"),
        col("dated").alias("valid_from"),
        least(next_entry_date, col("entry.expires")).alias("valid_to"),
        size("parts.labels").alias("n_labels"),
        size("parts.segments").alias("n_segments"),
    )
    return intervals.where(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def _candidate_patterns(url_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return `url, day, pattern` for each pattern that could match a URL, limited to the depths the lists use."""
    min_labels, max_labels, max_segments = intervals.agg(
        F.min("n_labels"), F.max("n_labels"), F.max("n_segments")
    ).first()
    labels = col("parts.labels")
    segments = col("parts.segments")
    parsed_df = url_days.withColumn("parts", evaluate_once(_parts(col("url")))).where(
        size(labels) >= (min_labels or 1)
    )
    host_depths = sequence(
        lit(min_labels or 1), least(size(labels), lit(max_labels or 1))
    )
    path_depths = sequence(lit(0), least(size(segments), lit(max_segments or 0)))
    exploded_df = parsed_df.withColumn("host_depth", explode(host_depths)).withColumn(
        "path_depth", explode(path_depths)
    )
    host = F.slice(labels, -col("host_depth"), col("host_depth"))
    path = F.slice(segments, 1, col("path_depth"))
    return exploded_df.select("url", "day", _build_pattern(host, path).alias("pattern"))


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add `blocked` and the best match's `list_name, pattern, valid_from, valid_to` to rows with `url, fetched_at`.

    Active intervals are ranked by longest host, then longest path, then allow before block, then list name.
    A capture with no match, host or timestamp isn't blocked and gets null match columns. All rows are kept, including
    duplicates. A list has at most one active interval per pattern and day, which bounds the join fan-out.
    """
    join_keys = {
        "url": col("url"),
        "day": to_utc_date(col("fetched_at").cast("timestamp")),
    }
    url_days = captures.select(*join_keys.values()).toDF(*join_keys).dropna().distinct()
    values_per_row = (
        len(intervals.columns)
        + (octet_length("pattern") + or_zero(octet_length("list_name"))) / 8
    )
    matches = _candidate_patterns(url_days, intervals).join(
        broadcast_if_small(intervals, values_per_row), "pattern"
    )
    active_matches = matches.where(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    active_matches = active_matches.withColumn("blocked", col("action") == "block")
    precedence = struct(-col("n_labels"), -col("n_segments"), *_VERDICT_COLUMNS)
    verdicts = active_matches.groupBy(*join_keys).agg(
        F.min(precedence).alias("verdict")
    )
    joined_df = join_null_safe(
        captures.drop(*_VERDICT_COLUMNS), verdicts, join_keys, "left"
    )
    joined_df = joined_df.select(
        "row.*", *(col("verdict")[name].alias(name) for name in _VERDICT_COLUMNS)
    )
    return joined_df.withColumn("blocked", coalesce("blocked", lit(False)))
