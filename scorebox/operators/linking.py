"""Entity resolution for the feed: link match ids to fixtures and spelling variants to canonical player names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    least,
    regexp_replace,
    row_number,
    sequence,
    struct,
    trim,
    unix_date,
    when,
    xxhash64,
)

from scorebox.functions import documents
from scorebox.functions.columns import (
    empty_to_null,
    alias_columns,
    all_not_null,
    to_utc_date,
)
from scorebox.functions.joins import lookup, union_by_name
from scorebox.operators.archive import explode_deliveries
from scorebox.schemas import INNINGS_KEY
from scorebox.sources.scratch import materialize

_PLAYER_COLUMNS = ("batsman", "bowler", "non_striker")
_FINGERPRINT_COLUMNS = ("inning", "over", "ball", *_PLAYER_COLUMNS, "runs_total")

# Two innings with the same players can match on a ball or two by chance, so a link requires an over's worth.
MIN_SHARED_BALLS = 6
# A match can run into a second day, and its events can arrive a day late.
MAX_FEED_DELAY_DAYS = 2


def fingerprint() -> Column:
    """Hash a ball's innings, position, players and runs. The result is null if any input is null."""
    return when(all_not_null(*_FINGERPRINT_COLUMNS), xxhash64(*_FINGERPRINT_COLUMNS))


def fingerprint_official_balls(docs: DataFrame) -> DataFrame:
    """Materialize the distinct `doc_id, match_date, inning, bowler, print` rows of the documents' deliveries."""
    deliveries = explode_deliveries(docs, documents.match_date().alias("match_date"))
    events = deliveries.withColumns(
        {"inning": col("team"), **documents.event_fields(col("delivery"))}
    )
    balls = events.select(
        "doc_id", "match_date", "inning", "bowler", fingerprint().alias("print")
    )
    # Partitioning by document improves compression and lets counts be pre-aggregated before the next shuffle.
    return materialize(balls.repartition("doc_id").distinct())


def link_fixtures(
    events: DataFrame, official_balls: DataFrame, keep_unlinked: bool = False
) -> DataFrame:
    """Return `match_id, inning, doc_id, shared_balls, fed_balls, document_balls` per feed innings and linked document.

    Matching uses distinct ball fingerprints, never match ids or dates. An id shared by several fixtures therefore
    links to all their documents, even on the same day, and a match resent under another id is still recognized.
    The overlap must cover at least half the balls of the smaller innings, so a truncated feed can also link.
    With `keep_unlinked`, unmatched rows are kept with a null `doc_id`, so every feed innings has a row.
    """
    feed_balls = events.select(
        empty_to_null("match_id").alias("match_id"),
        "inning",
        fingerprint().alias("print"),
    )
    feed_balls = (
        feed_balls.where(all_not_null(*INNINGS_KEY))
        .repartition(*INNINGS_KEY)
        .distinct()
    )
    doc_rank = row_number().over(Window.partitionBy("print").orderBy("doc_id"))
    ranked_official = official_balls.where(all_not_null("print")).select(
        "doc_id", "print", doc_rank.alias("holder")
    )
    # The join also yields each feed innings' size: count each ball once, on its first document or its unmatched row.
    is_first_occurrence = all_not_null("print") & (
        col("holder").isNull() | (col("holder") == 1)
    )
    pairs = feed_balls.join(ranked_official, "print", "left").groupBy(
        *INNINGS_KEY, "doc_id"
    )
    pairs = pairs.agg(
        count("holder").alias("shared_balls"),
        count_if(is_first_occurrence).alias("fed_balls"),
    )
    # Each window partition holds only one row per candidate document, regardless of the number of balls.
    pairs = pairs.withColumn(
        "fed_balls", F.sum("fed_balls").over(Window.partitionBy(*INNINGS_KEY))
    )
    official_counts = official_balls.groupBy("doc_id", "inning").agg(
        count("print").alias("document_balls")
    )
    candidates = lookup(pairs, official_counts, ["doc_id", "inning"], "left")
    shared_balls = col("shared_balls")
    is_link = (shared_balls >= MIN_SHARED_BALLS) & (
        2 * shared_balls >= least("fed_balls", "document_balls")
    )
    return (
        candidates.withColumn("doc_id", when(is_link, col("doc_id")))
        if keep_unlinked
        else candidates.where(is_link)
    )


def with_fixture_keys(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `doc_id` and `fed_date`, which together with `match_id` identify each event's fixture.

    A match id is shared if it has more than two innings or links to several documents. Any other id is one fixture
    and gets its linked document, if any. For a shared id, an event's candidates are the linked documents dated on its
    UTC day or up to two days earlier in which its bowler bowls to the same team. An exact fingerprint match takes
    priority, then the latest date, then the lowest `doc_id`. If there is no candidate, `fed_date` is set to the
    event's day; it is null in all other cases.
    """
    official_balls = fingerprint_official_balls(docs)
    innings = materialize(
        link_fixtures(events, official_balls, keep_unlinked=True).select(
            *INNINGS_KEY, "doc_id"
        )
    )
    links = innings.where(all_not_null("doc_id"))
    events = events.withColumn("match_id", empty_to_null("match_id"))
    is_shared = (count_distinct("inning") > 2) | ~F.min("doc_id").eqNullSafe(
        F.max("doc_id")
    )
    match_ids = innings.groupBy("match_id").agg(
        is_shared.alias("is_shared"), F.min("doc_id").alias("only_document")
    )
    match_ids = materialize(match_ids)
    shared_ids = materialize(match_ids.where("is_shared").select("match_id"))

    candidates = materialize(links.join(shared_ids, "match_id", "left_semi")).join(
        official_balls, ["doc_id", "inning"]
    )
    eligible_dates = sequence("match_date", date_add("match_date", MAX_FEED_DELAY_DAYS))
    candidates = materialize(candidates).withColumn("day", explode(eligible_dates))
    latest_doc_id = F.min(struct(-unix_date("match_date"), "doc_id"))["doc_id"]
    # Only events with a shared match id need to be resolved individually.
    shared_events = lookup(events, shared_ids, ["match_id"], "left_semi")
    shared_events = shared_events.withColumns(
        {"day": to_utc_date("event_time"), "print": fingerprint()}
    )
    for link_column in ("print", "bowler"):
        join_keys = [*INNINGS_KEY, "day", link_column]
        best_docs = (
            candidates.where(all_not_null(link_column))
            .groupBy(*join_keys)
            .agg(latest_doc_id.alias(f"by_{link_column}"))
        )
        shared_events = lookup(shared_events, best_docs, join_keys, "left")
    doc_id = coalesce("by_print", "by_bowler")
    fixture_keys = {"doc_id": doc_id, "fed_date": when(doc_id.isNull(), col("day"))}
    unshared_events = lookup(events, match_ids, ["match_id"], "left").where(
        "is_shared IS NOT TRUE"
    )
    unshared_events = unshared_events.select(
        *events.columns, col("only_document").alias("doc_id")
    )
    return union_by_name(
        [
            shared_events.select(*events.columns, *alias_columns(fixture_keys)),
            unshared_events,
        ]
    )


def find_name_variants(events: DataFrame) -> DataFrame:
    """Find spellings that differ from a more frequent name only in case, whitespace or Unicode form.

    Gold tables key players by exact name, so each variant splits a player's stats. Matching is accent-sensitive.
    """
    name_counts = (
        events.select(explode(array(*_PLAYER_COLUMNS)).alias("name"))
        .groupBy("name")
        .count()
    )
    normalized = trim(regexp_replace("name", r"[\s\p{Z}]+", " "))
    spellings = (
        materialize(name_counts)
        .where(normalized != "")
        .withColumn("same", collate(normalized, "UNICODE_CI"))
    )
    most_frequent = F.min(struct((-col("count")).alias("order"), "name", "count"))
    groups = spellings.groupBy("same").agg(
        most_frequent.alias("usual"), count("*").alias("spellings")
    )
    return (
        lookup(spellings, groups.where(col("spellings") > 1), ["same"])
        .where(col("name") != col("usual.name"))
        .select("name", "count", "usual.name", "usual.count")
        .toDF("variant", "mentions", "usual_name", "usual_mentions")
    )
