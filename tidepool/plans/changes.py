"""Change-feed jobs against the trace collection: put, update, upsert, delete, versioned writes,
routed bulk upserts and the whole feed applied in order.

Each job computes the next snapshot with joins and aggregates, writes it (and any reject or
conflict table) to a new folder under the shared root, publishes it after the write succeeded and
returns the published rows. The collection being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import documents as docs
from tidepool.plans.common import table
from tidepool.session import fresh_folder, shared_root
from tidepool.streaming.sinks import publish_snapshot

FIELDS = ["application_name", "name", "contrast_status", "content_body", "order_id"]
PATCH_FIELDS = FIELDS + ["remark"]
TARGET = "trace_docs"
ROUTABLE_SQL = "target_index IS NOT NULL AND target_index <> '' AND doc_id IS NOT NULL"


def feed(spark: SparkSession, folder: str, op: str | None = None, targets: tuple[str, ...] = (TARGET,)) -> DataFrame:
    """Change rows for the trace collection (exact index name, id present), each seq once."""
    df = table(spark, folder, "doc_patches").filter(
        F.col("target_index").isin(*targets) & F.col("doc_id").isNotNull() & F.col("op").isNotNull())
    if op is not None:
        df = df.filter(F.col("op") == op)
    # Rows repeated with the same seq are identical copies: a hash distinct keeps one.
    return df.distinct()


def publish(spark: SparkSession, df: DataFrame, label: str, side: dict[str, DataFrame] | None = None
            ) -> DataFrame:
    """Write side tables, then the snapshot, then publish; return the published snapshot."""
    root = fresh_folder(spark, label)
    for name, side_df in (side or {}).items():
        side_df.write.mode("errorifexists").parquet(f"{root}/{name}")
    return spark.read.parquet(publish_snapshot(df, root))


def put_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Insert or wholly replace documents from the feed's index operations (latest seq wins)."""
    target = table(spark, folder, TARGET).select(
        "_id", "demo_id", "agent_start_time", *FIELDS)
    out = docs.put(target, feed(spark, folder, "index"), "doc_id", FIELDS)
    return publish(spark, out, "put-documents")


def update_existing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merge update patches into existing documents; patches to unknown ids are rejected."""
    target = table(spark, folder, TARGET).select("_id", *FIELDS)
    out, rejects = docs.update_existing(target, feed(spark, folder, "update"), "doc_id", PATCH_FIELDS)
    return publish(spark, out.select("_id", *PATCH_FIELDS), "update-documents", {"rejects": rejects})


def upsert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merge upsert patches field by field; new ids become documents of their patched fields."""
    target = table(spark, folder, TARGET).select("_id", *FIELDS)
    out = docs.upsert(target, feed(spark, folder, "upsert"), "doc_id", PATCH_FIELDS)
    return publish(spark, out.select("_id", *PATCH_FIELDS), "upsert-documents")


def delete_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the documents named by the feed's delete operations."""
    target = table(spark, folder, TARGET).select("_id", "demo_id", "application_name")
    out = docs.delete(target, feed(spark, folder, "delete").select("doc_id"), "doc_id")
    return publish(spark, out, "delete-documents")


def versioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Index writes with optional versions; stale versions go to a conflict table."""
    target = table(spark, folder, TARGET).select("_id", "_version", *FIELDS)
    # Decisions feed both the collection and the conflict table: computed once and checkpointed
    # to the shared folder, which also cuts the lineage before the two writes.
    shared_root(spark)
    decisions = docs.version_decisions(target, feed(spark, folder, "index"), "doc_id").checkpoint()
    out = docs.apply_version_decisions(target, decisions, "doc_id", FIELDS)
    return publish(spark, out, "versioned-write", {"conflicts": docs.version_conflicts(decisions, "doc_id")})


def apply_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Index, update, upsert and delete operations applied together in seq order."""
    target = table(spark, folder, TARGET).select("_id", "demo_id", *FIELDS)
    changes = feed(spark, folder)
    out = docs.apply_feed(target, changes, "doc_id", PATCH_FIELDS)
    rejects = docs.feed_rejects(target, changes, "doc_id")
    return publish(spark, out.select("_id", "demo_id", *PATCH_FIELDS), "apply-change-feed",
                   {"rejects": rejects})


def trace_document_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that a trace document has had, with the time it was valid, so that the collection can be read as it
    was at any time: the rows with `valid_from` null or at most that time, and `valid_to` null or later."""
    target = table(spark, folder, TARGET).select("_id", "demo_id", *FIELDS)
    changes = feed(spark, folder)
    # Read by the history, twice, and by the rejects: computed once, in the shared folder.
    shared_root(spark)
    events = docs.feed_events(target, changes, "doc_id", PATCH_FIELDS, "patched_at").checkpoint()
    unchanged = target.join(changes.select(F.col("doc_id").alias("_id")), "_id", "left_anti").withColumn("version", F.lit(1).cast("long"))
    out = docs.states(events, "patched_at").unionByName(unchanged, allowMissingColumns=True)
    rejects = events.where("op = 'update' and not _exists").select("_id", "seq", "patched_at", *PATCH_FIELDS)
    return publish(spark, out.select("_id", "version", "from_seq", "valid_from", "valid_to", "demo_id", *PATCH_FIELDS),
                   "trace-document-history", {"rejects": rejects})


def bulk_skipped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many changes the routed bulk upsert skips: those without a target collection or an id."""
    rows = table(spark, folder, "doc_patches").select("seq", "target_index", "doc_id").distinct()
    return rows.filter(f"NOT ({ROUTABLE_SQL})").agg(F.count(F.lit(1)).alias("skipped"))


def bulk_upsert_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Every change row as an upsert routed by (target collection, id); rows lacking either are
    skipped and counted. trace_docs starts from the table, trace_docs_v2 empty. Each collection is
    written to its own folder; the skipped count is written beside them."""
    patches = table(spark, folder, "doc_patches").distinct().filter(ROUTABLE_SQL)
    skipped = bulk_skipped_rows(spark, folder)
    stored = table(spark, folder, TARGET).select(F.lit(TARGET).alias("_index"), "_id", *FIELDS)
    keyed = patches.select(F.col("target_index").alias("_index"), F.col("doc_id").alias("_id"),
                           "seq", *PATCH_FIELDS)
    merged = (keyed.groupBy("_index", "_id")
              .agg(*[docs.latest_non_null(f, "seq") for f in PATCH_FIELDS]))
    for f in ["remark"]:
        stored = stored.withColumn(f, F.lit(None).cast("string"))
    p = merged.select("_index", "_id", *[F.col(f).alias(f"_p_{f}") for f in PATCH_FIELDS])
    out = stored.join(p, ["_index", "_id"], "full_outer").select(
        "_index", "_id", *[F.coalesce(F.col(f"_p_{f}"), F.col(f)).alias(f) for f in PATCH_FIELDS])
    root = fresh_folder(spark, "bulk-upsert")
    skipped.write.mode("errorifexists").parquet(f"{root}/skipped")
    out.write.mode("errorifexists").partitionBy("_index").parquet(f"{root}/collections")
    result = spark.read.schema(out.schema).parquet(f"{root}/collections")
    return result.select("_index", "_id", *PATCH_FIELDS)


# DuckDB statements of the same results over tables registered under their own names.

_FEED = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM doc_patches
           WHERE op = '{op}' AND target_index = 'trace_docs' AND doc_id IS NOT NULL)"""

_MERGED = """,
m AS (SELECT doc_id,
        arg_max(application_name, seq) FILTER (WHERE application_name IS NOT NULL) AS application_name,
        arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
        arg_max(contrast_status, seq) FILTER (WHERE contrast_status IS NOT NULL) AS contrast_status,
        arg_max(content_body, seq) FILTER (WHERE content_body IS NOT NULL) AS content_body,
        arg_max(order_id, seq) FILTER (WHERE order_id IS NOT NULL) AS order_id,
        arg_max(remark, seq) FILTER (WHERE remark IS NOT NULL) AS remark
      FROM p GROUP BY doc_id)"""

PUT_RESULT_SQL = _FEED.format(op="index") + """,
latest AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1)
SELECT _id, demo_id, agent_start_time, application_name, name, contrast_status, content_body, order_id
FROM trace_docs WHERE _id NOT IN (SELECT doc_id FROM latest)
UNION ALL
SELECT doc_id, NULL::BIGINT, NULL::TIMESTAMPTZ, application_name, name, contrast_status, content_body, order_id
FROM latest"""

UPDATE_RESULT_SQL = _FEED.format(op="update") + _MERGED + """
SELECT t._id, coalesce(m.application_name, t.application_name), coalesce(m.name, t.name),
       coalesce(m.contrast_status, t.contrast_status), coalesce(m.content_body, t.content_body),
       coalesce(m.order_id, t.order_id), m.remark
FROM trace_docs t LEFT JOIN m ON m.doc_id = t._id"""

UPSERT_RESULT_SQL = _FEED.format(op="upsert") + _MERGED + """
SELECT coalesce(t._id, m.doc_id) AS _id, coalesce(m.application_name, t.application_name),
       coalesce(m.name, t.name), coalesce(m.contrast_status, t.contrast_status),
       coalesce(m.content_body, t.content_body), coalesce(m.order_id, t.order_id), m.remark
FROM trace_docs t FULL OUTER JOIN m ON m.doc_id = t._id"""

DELETE_RESULT_SQL = _FEED.format(op="delete") + """
SELECT _id, demo_id, application_name FROM trace_docs WHERE _id NOT IN (SELECT doc_id FROM p)"""

BULK_UPSERT_RESULT_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM doc_patches
           WHERE target_index IS NOT NULL AND target_index <> '' AND doc_id IS NOT NULL),
m AS (SELECT target_index AS _index, doc_id AS _id,
        arg_max(application_name, seq) FILTER (WHERE application_name IS NOT NULL) AS application_name,
        arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
        arg_max(contrast_status, seq) FILTER (WHERE contrast_status IS NOT NULL) AS contrast_status,
        arg_max(content_body, seq) FILTER (WHERE content_body IS NOT NULL) AS content_body,
        arg_max(order_id, seq) FILTER (WHERE order_id IS NOT NULL) AS order_id,
        arg_max(remark, seq) FILTER (WHERE remark IS NOT NULL) AS remark
      FROM p GROUP BY 1, 2),
t AS (SELECT 'trace_docs' AS _index, * FROM trace_docs)
SELECT coalesce(t._index, m._index) AS _index, coalesce(t._id, m._id) AS _id,
       coalesce(m.application_name, t.application_name), coalesce(m.name, t.name),
       coalesce(m.contrast_status, t.contrast_status), coalesce(m.content_body, t.content_body),
       coalesce(m.order_id, t.order_id), m.remark
FROM t FULL OUTER JOIN m ON m._index = t._index AND m._id = t._id"""

SKIPPED_CHANGES_SQL = f"""
SELECT count(DISTINCT seq) AS skipped FROM doc_patches WHERE NOT ({ROUTABLE_SQL})"""
