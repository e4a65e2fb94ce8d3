"""Data quality audits for the feed."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import linking, quality
from scorebox.queries import definitions as sql
from scorebox.sources import datasets


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily data quality violations in bronze, before silver's default values mask them.

    One row per UTC day. An event that violates several rules counts under each.
    """
    return quality.count_daily_violations(datasets.ball_events(spark, data_dir))


DAILY_VIOLATIONS_SQL = f"""
SELECT timezone('UTC', event_time)::DATE AS day, count(*) AS events,
       count(*) FILTER (NOT ({sql.HAS_BALL_KEY})) AS missing_key,
       count(*) FILTER (coalesce(batsman, '') = '' OR coalesce(bowler, '') = '') AS missing_player,
       count(*) FILTER (runs_batter::BIGINT + runs_extras + runs_total + extras_wides + extras_no_balls IS NULL)
           AS missing_runs,
       count(*) FILTER (runs_total <> runs_batter::BIGINT + runs_extras) AS bad_total,
       count(*) FILTER ("over" NOT BETWEEN 0 AND 49 OR ball < 1 OR runs_batter NOT BETWEEN 0 AND 7) AS out_of_range,
       count(*) FILTER (team <> inning) AS team_mismatch,
       count(*) - count(DISTINCT ball_events) AS repeats
FROM ball_events GROUP BY 1
"""


def feed_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the overs and balls missing from bronze so they can be backfilled.

    One row per missing range. Gaps after the last observed ball or over can't be detected.
    """
    return quality.find_gaps(datasets.ball_events(spark, data_dir))


GAPS_SQL = f"""
WITH placed AS (FROM ball_events WHERE {sql.HAS_BALL_KEY} AND "over" >= 0 AND ball >= 1)
SELECT * FROM (
    SELECT match_id, inning, 'over' AS kind, NULL::INTEGER AS "over",
           lag(number, 1, -1) OVER (PARTITION BY match_id, inning ORDER BY number) + 1 AS gap_from, number - 1 AS gap_to
    FROM (SELECT DISTINCT match_id, inning, "over" AS number FROM placed)
    UNION ALL
    SELECT match_id, inning, 'ball', "over",
           lag(ball, 1, 0) OVER (PARTITION BY match_id, inning, "over" ORDER BY ball) + 1, ball - 1
    FROM (SELECT DISTINCT match_id, inning, "over", ball FROM placed)
) WHERE gap_from <= gap_to
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the topic, and flag those that are not in the declared schema.

    One row per top-level field and JSON type, and one for all unparseable payloads.
    """
    return quality.detect_schema_drift(datasets.feed(data_dir).read(spark))


SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT broker_time, entry.key AS field,
           CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                           WHEN 'DOUBLE' THEN 'real' ELSE lower(entry.type) END AS json_type
    FROM (SELECT record_offset, broker_time, message FROM {sql.DECODED_FEED}), json_each(message) AS entry
    QUALIFY row_number() OVER (PARTITION BY record_offset, entry.key ORDER BY entry.id DESC) = 1
    UNION ALL
    SELECT broker_time, NULL, 'unreadable' FROM {sql.DECODED_FEED} WHERE message IS NULL
)
SELECT field, json_type, count(*) AS records, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       (json_type = 'string' AND field IN ('match_id', 'inning', 'team', 'batsman', 'bowler', 'non_striker'))
       OR (json_type = 'integer' AND field IN ('match_id', 'over', 'ball', 'runs_batter', 'runs_extras', 'runs_total',
                                               'extras_wides', 'extras_no_balls')) AS expected
FROM fields GROUP BY 1, 2
"""


def feed_document_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against the official documents ball by ball, and return all mismatches.

    One row per ball that is missing from either source or has different runs. Non-unique match numbers are excluded.
    """
    return quality.reconcile(
        datasets.ball_events(spark, data_dir),
        datasets.match_docs(spark, data_dir, "runs.total"),
    )


RECONCILIATION_SQL = f"""
WITH compared AS (
    SELECT info.event.match_number::VARCHAR AS match_id, min(doc_id) AS doc_id FROM match_docs
    WHERE info.event.match_number::VARCHAR IN (SELECT match_id FROM ball_events) GROUP BY 1 HAVING count(*) = 1
), official AS (
    SELECT match_id, team AS inning, "over", ball, d.runs.total AS document_runs, true AS documented
    FROM {sql.DOCUMENT_DELIVERIES} JOIN compared USING (doc_id) WHERE team IS NOT NULL AND "over" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, team, "over", ball ORDER BY innings_no DESC, seq DESC) = 1
), received AS (
    SELECT match_id, inning, "over", ball, runs_total AS feed_runs, true AS fed
    FROM ball_events WHERE {sql.HAS_BALL_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY match_id, inning, "over", ball ORDER BY event_time DESC, runs_total DESC NULLS LAST) = 1
)
SELECT match_id, inning, "over", ball, doc_id,
       CASE WHEN fed IS NULL THEN 'missing_in_feed' WHEN documented IS NULL THEN 'missing_in_document'
            WHEN feed_runs IS DISTINCT FROM document_runs THEN 'runs_differ' END AS problem,
       feed_runs, document_runs
FROM (FROM official FULL JOIN received USING (match_id, inning, "over", ball)) JOIN compared USING (match_id)
WHERE problem IS NOT NULL
"""


def match_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match numbers shared by multiple documents, distinguishing key collisions from duplicates.

    One row per document with a shared number. If a number covers multiple fixtures, gold merges different matches.
    """
    return quality.find_match_number_collisions(
        datasets.match_docs(spark, data_dir), datasets.ball_events(spark, data_dir)
    )


MATCH_ID_COLLISIONS_SQL = """
WITH numbered AS (
    SELECT doc_id, info.event.match_number::VARCHAR AS match_id,
           min(doc_id) OVER (PARTITION BY info.event.match_number, list_min(info.dates), info.venue,
                                          coalesce(list_sort(list_distinct(info.teams)), [])) AS first_doc_id
    FROM match_docs WHERE info.event.match_number IS NOT NULL
)
SELECT doc_id, match_id, first_doc_id, count(*) OVER same_number AS documents,
       count(DISTINCT first_doc_id) OVER same_number AS fixtures, coalesce(fed, 0) AS bronze_rows
FROM numbered LEFT JOIN (SELECT match_id, count(*) AS fed FROM ball_events GROUP BY 1) USING (match_id)
WINDOW same_number AS (PARTITION BY match_id) QUALIFY documents > 1
"""


def feed_fixture_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each innings in the feed to its official documents, even if the match ID is shared or mistyped.

    One row per match ID, innings and document that overlap by at least six balls and at least half of the smaller set.
    """
    docs = datasets.repartitioned_match_docs(
        spark, data_dir, "batter", "bowler", "non_striker", "runs", "extras"
    )
    return linking.link_fixtures(
        datasets.ball_events(spark, data_dir), linking.fingerprint_official_balls(docs)
    )


FIXTURE_LINKS_SQL = f"WITH {sql.FIXTURE_LINKS} FROM links"


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a player's statistics, and map each to its canonical name.

    One row per spelling that differs from a more frequent one only in case, whitespace or Unicode normalization.
    """
    return linking.find_name_variants(datasets.ball_events(spark, data_dir))


NAME_VARIANTS_SQL = r"""
SELECT name AS variant, mentions,
       first_value(name) OVER same AS usual_name, first_value(mentions) OVER same AS usual_mentions
FROM (SELECT name, count(*) AS mentions,
             lower(nfc_normalize(trim(regexp_replace(name, '[\s\p{Z}]+', ' ', 'g')))) AS tidied
      FROM (SELECT unnest([batsman, bowler, non_striker]) AS name FROM ball_events) GROUP BY name)
WHERE tidied <> ''
WINDOW same AS (PARTITION BY tidied ORDER BY mentions DESC, name)
QUALIFY variant <> usual_name
"""
