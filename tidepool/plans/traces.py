"""Search and facet jobs over the trace document collection.

Predicates are plain columns, so they reach the Parquet scan as pushed filters; only the columns a
job returns are read. Calendar buckets are cut at UTC+8 with fixed-offset epoch arithmetic.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import parse_local_timestamp
from tidepool.operators.facets import date_histogram, field_stats
from tidepool.operators.filters import all_of, in_range, nested_matches, project_fields, terms
from tidepool.operators.documents import fetch
from tidepool.operators.ranking import global_top_n
from tidepool.plans.common import table

ZONE = "+08:00"
# Text forms of the local start time, tried in this order (the whole string must match).
START_TIME_PATTERNS = ["yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss"]


def traces(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "trace_docs")


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def scan_trace_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its id and fields as stored, steps included."""
    return traces(spark, folder).select("_id", "_version", "demo_id", "application_name",
                                        "contrast_status", "agent_start_time", "steps")


def project_trace_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Only fields matching ``agent_*``, ``name`` or ``order_id`` and not ``*_zh``, plus ``_id``."""
    return project_fields(traces(spark, folder), ["agent_*", "name", "order_id"], ["*_zh"])


def requested_delete_ids(spark: SparkSession, folder: str) -> DataFrame:
    patches = table(spark, folder, "doc_patches")
    return patches.filter((F.col("op") == "delete") & F.col("doc_id").isNotNull()).select("doc_id")


def get_docs_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents for the ids requested by delete operations; misses give no row."""
    found = fetch(traces(spark, folder), requested_delete_ids(spark, folder), "doc_id")
    return found.select("_id", "demo_id", "application_name", "name")


def search_time_range_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents started in [2026-03-04, 2026-03-05) UTC, newest first, at most 1000, with the
    uncapped hit count on every row."""
    hits = traces(spark, folder).filter(
        in_range("agent_start_time", utc(2026, 3, 4), utc(2026, 3, 5))
    ).select("_id", "agent_start_time", "application_name")
    total = hits.agg(F.count(F.lit(1))).scalar()
    top = global_top_n(hits, [F.col("agent_start_time").desc(), F.col("_id")], 1000)
    return top.select(F.col("rank").cast("int"), "_id", "agent_start_time", "application_name",
                      total.alias("total"))


def count_matching_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Hit counts for match-all and for ``contrast_status >= 2``, from one scan."""
    counts = traces(spark, folder).agg(
        F.count(F.lit(1)).alias("all"), F.count_if(F.col("contrast_status") >= 2).alias("status_ge_2"))
    return counts.selectExpr("stack(2, 'all', `all`, 'status_ge_2', status_ge_2) as (query, hits)")


def filter_terms_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose application name is exactly one of three terms."""
    return traces(spark, folder).filter(
        terms("application_name", ["ledger-gateway", "order-svc", "auth-edge"])
    ).select("_id", "application_name")


def filter_all_conjunction(spark: SparkSession, folder: str) -> DataFrame:
    """Application terms AND a start-time range AND a status floor; a null fails."""
    cond = all_of(terms("application_name", ["ledger-gateway", "cart-svc"]),
                  in_range("agent_start_time", utc(2026, 3, 3), utc(2026, 3, 6)),
                  F.col("contrast_status") >= 1)
    return traces(spark, folder).filter(cond).select(
        "_id", "application_name", "agent_start_time", "contrast_status")


def _slow_failed_db_step(e):
    return (e["op"] == "db.query") & (e["elapsed_ms"] >= 100) & (e["status"] != 0)


def filter_nested_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents where one single step is a slow, failed ``db.query``; with the count of such steps."""
    matching = nested_matches("steps", _slow_failed_db_step)
    return (traces(spark, folder).select("_id", matching.cast("int").alias("matching_steps"))
            .filter(F.col("matching_steps") > 0))


def parse_agent_start_time(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC+8 start-time text parsed into an instant (null when no form matches)."""
    parsed = parse_local_timestamp(F.col("agent_start_time_zh"), START_TIME_PATTERNS, ZONE)
    return traces(spark, folder).select("_id", parsed.alias("parsed")) \
        .withColumn("ok", F.col("parsed").isNotNull())


def _status_stats(df: DataFrame) -> DataFrame:
    s = field_stats(df, "contrast_status")
    return s.select(F.col("count").cast("long"), F.col("min").cast("int"), F.col("max").cast("int"),
                    F.col("avg").cast("double"), F.col("sum").cast("long"))


def field_stats_contrast_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, avg and sum of contrast_status."""
    return _status_stats(traces(spark, folder))


def field_stats_filtered_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """The same statistics for documents of application ``ledger-gateway`` only."""
    return _status_stats(traces(spark, folder).filter(F.col("application_name") == "ledger-gateway"))


def date_histogram_month_utc8(spark: SparkSession, folder: str) -> DataFrame:
    """Start times per calendar month at UTC+8, empty months included."""
    return date_histogram(traces(spark, folder), "agent_start_time", "month", ZONE)


def date_histogram_week_utc8(spark: SparkSession, folder: str) -> DataFrame:
    """Start times per Monday-based week at UTC+8, empty weeks included."""
    return date_histogram(traces(spark, folder), "agent_start_time", "week", ZONE)


def step_latency_stats_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, count, min, max and mean step duration and failed steps."""
    steps = traces(spark, folder).select("application_name", F.explode("steps").alias("s")) \
        .filter(F.col("s").isNotNull() & F.col("s.elapsed_ms").isNotNull())
    return steps.groupBy("application_name").agg(
        F.count(F.lit(1)).alias("steps"), F.min("s.elapsed_ms").alias("min_ms"),
        F.max("s.elapsed_ms").alias("max_ms"), F.avg("s.elapsed_ms").alias("avg_ms"),
        F.count_if(F.col("s.status").isNotNull() & (F.col("s.status") != 0)).alias("failed"))


# DuckDB statements of the same results over tables registered under their own names.

TRACE_SCAN_SQL = """
SELECT _id, _version, demo_id, application_name, contrast_status, agent_start_time, steps FROM trace_docs"""

TRACE_PROJECTION_SQL = "SELECT _id, agent_start_time, name, order_id FROM trace_docs"

DOCS_FOR_DELETE_IDS_SQL = """
SELECT _id, demo_id, application_name, name FROM trace_docs
WHERE _id IN (SELECT doc_id FROM doc_patches WHERE op = 'delete' AND doc_id IS NOT NULL)"""

NEWEST_1000_IN_DAY_SQL = """
WITH hits AS (SELECT _id, agent_start_time, application_name FROM trace_docs
              WHERE agent_start_time >= TIMESTAMPTZ '2026-03-04 00:00:00+00'
                AND agent_start_time < TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT rank::INTEGER AS rank, _id, agent_start_time, application_name, (SELECT count(*) FROM hits) AS total
FROM (SELECT *, row_number() OVER (ORDER BY agent_start_time DESC, _id) AS rank FROM hits) WHERE rank <= 1000"""

HIT_COUNTS_SQL = """
SELECT 'all' AS query, count(*) AS hits FROM trace_docs
UNION ALL SELECT 'status_ge_2', count(*) FROM trace_docs WHERE contrast_status >= 2"""

APPLICATION_TERMS_SQL = """
SELECT _id, application_name FROM trace_docs
WHERE application_name IN ('ledger-gateway', 'order-svc', 'auth-edge')"""

CONJUNCTION_SQL = """
SELECT _id, application_name, agent_start_time, contrast_status FROM trace_docs
WHERE application_name IN ('ledger-gateway', 'cart-svc')
  AND agent_start_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00'
  AND agent_start_time < TIMESTAMPTZ '2026-03-06 00:00:00+00'
  AND contrast_status >= 1"""

NESTED_STEP_MATCHES_SQL = """
SELECT _id, m::INTEGER AS matching_steps FROM (
  SELECT _id, len(list_filter(steps, lambda s: s.op = 'db.query' AND s.elapsed_ms >= 100 AND s.status <> 0)) AS m
  FROM trace_docs) WHERE m > 0"""

STATUS_STATS_SQL = """
SELECT count(contrast_status) AS count, min(contrast_status) AS min, max(contrast_status) AS max,
       avg(contrast_status) AS avg, coalesce(sum(contrast_status), 0)::BIGINT AS sum FROM trace_docs"""

LEDGER_STATUS_STATS_SQL = STATUS_STATS_SQL + " WHERE application_name = 'ledger-gateway'"

_LOCAL_STARTS = """
WITH l AS (SELECT make_timestamp((epoch_ms(agent_start_time) + 28800000) * 1000) AS lt
           FROM trace_docs WHERE agent_start_time IS NOT NULL)"""

MONTHLY_STARTS_UTC8_SQL = _LOCAL_STARTS + """,
c AS (SELECT date_trunc('month', lt) AS b, count(*) AS doc_count FROM l GROUP BY 1),
r AS (SELECT unnest(range(min(b), max(b) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS b FROM c)
SELECT to_timestamp((epoch_ms(r.b) - 28800000) / 1000) AS bucket_start, strftime(r.b, '%Y-%m-%d') AS label,
       coalesce(doc_count, 0)::BIGINT AS doc_count
FROM r LEFT JOIN c USING (b)"""

WEEKLY_STARTS_UTC8_SQL = _LOCAL_STARTS + """,
c AS (SELECT date_trunc('week', lt) AS b, count(*) AS doc_count FROM l GROUP BY 1),
r AS (SELECT unnest(range(min(b), max(b) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS b FROM c)
SELECT to_timestamp((epoch_ms(r.b) - 28800000) / 1000) AS bucket_start, strftime(r.b, '%Y-%m-%d') AS label,
       coalesce(doc_count, 0)::BIGINT AS doc_count
FROM r LEFT JOIN c USING (b)"""

STEP_LATENCY_SQL = """
WITH s AS (SELECT application_name, unnest(steps) AS st FROM trace_docs)
SELECT application_name, count(*) AS steps, min(st.elapsed_ms) AS min_ms, max(st.elapsed_ms) AS max_ms,
       avg(st.elapsed_ms) AS avg_ms, count(*) FILTER (WHERE st.status IS NOT NULL AND st.status <> 0) AS failed
FROM s WHERE st IS NOT NULL AND st.elapsed_ms IS NOT NULL GROUP BY application_name"""
