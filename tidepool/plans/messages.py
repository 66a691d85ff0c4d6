"""JSON message jobs: strict decoding with a quarantine, republishing, schema-inferring appends and
upserting keyed messages into a collection."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.messages import decode_messages, encode_message, string_member
from tidepool.functions.text import utf8
from tidepool.plans.common import JSON_TOPIC, topic_records
from tidepool.session import fresh_folder, job_folder
from tidepool.sources.tables import table_path
from tidepool.streaming import jobs
from tidepool.streaming.sinks import latest_publication, publish_snapshot, routed_job

CLEAN_TOPIC = "messages-clean"
DECLARED_MEMBERS = [("title", T.StringType()), ("body", T.StringType()), ("prio", T.LongType())]


def message_rows(spark: SparkSession, folder: str, columns=("timestamp", "key")) -> DataFrame:
    """Each JSON-topic record once (tombstones skipped), decoded with an ``ok`` flag."""
    return decode_messages(topic_records(spark, folder, JSON_TOPIC, columns))


def good_messages(spark: SparkSession, folder: str, columns=("timestamp", "key")) -> DataFrame:
    return message_rows(spark, folder, columns).filter("ok")


def decode_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed title and body of every good payload; bad payloads go to a quarantine with their
    partition, offset and raw text, written in the same pass."""
    rows = message_rows(spark, folder, ()).select("partition", "offset", "raw", "title", "body", "ok")
    route = F.when(F.col("ok"), F.lit("kept")).otherwise(F.lit("quarantine"))
    kept, _ = routed_job(spark, rows.withColumn("_route", route).drop("ok"), "_route", "json-quarantine")
    return kept.select("partition", "offset", "title", "body")


def republish_clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Good messages re-encoded as canonical JSON (nulls written), keyed as before, appended to the
    clean topic of a log folder and returned from there."""
    good = good_messages(spark, folder, ("key",))
    out = good.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                      F.lit(CLEAN_TOPIC).alias("topic"), F.col("key"),
                      encode_message(["title", "body"]).cast("binary").alias("value"))
    path = fresh_folder(spark, "clean-topic")
    out.write.mode("append").partitionBy("topic").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select("src_partition", "src_offset", "topic", "key", "value")


def _member_type(type_name: str) -> T.DataType:
    simple = {"STRING": T.StringType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
              "BOOLEAN": T.BooleanType()}
    if type_name in simple:
        return simple[type_name]
    if type_name.startswith("DECIMAL"):
        return T.DoubleType()
    return T.StringType()


def infer_members(objects: DataFrame, column: str = "_v") -> list[tuple[str, T.DataType]]:
    """Top-level member names and types of JSON objects, by name.

    One row for each member name comes back to the driver: as many as the result has columns.
    """
    members = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col(column).outer())).filter("key IS NOT NULL")
    found = members.groupBy("key").agg(F.schema_of_variant_agg("value").alias("type")).orderBy("key").collect()
    return [(r.key, _member_type(r.type)) for r in found]


def member_column(v, name: str, data_type: T.DataType):
    """One top-level member of a VARIANT object as a typed column; strings only from JSON strings, whole numbers only
    from JSON's whole numbers."""
    path = "$[" + json.dumps(name) + "]"
    if isinstance(data_type, T.StringType):
        return string_member(F.variant_get(v, path, "variant"))
    if isinstance(data_type, T.LongType):
        member = F.variant_get(v, path, "variant")
        return F.when(F.schema_of_variant(member) == "BIGINT", member.cast("long"))
    return F.try_variant_get(v, path, data_type.simpleString())


def named_apart(members: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each member. Names differ in more than case, as Parquet tables need: where a name is taken,
    a number follows it."""
    used, names = {t.lower() for t in taken}, {}
    for member in members:
        name, n = member, 1
        while name.lower() in used:
            n += 1
            name = f"{member}_{n}"
        used.add(name.lower())
        names[member] = name
    return names


def registered_members(spark: SparkSession, root: str, found: list[tuple[str, T.DataType]], taken: list[str]) -> list[tuple[str, str, T.DataType]]:
    """(member, column, type) of all members that this or an earlier run with the same ``root`` found.

    A member keeps the column name and type that it got first, so tables of several runs fit together.
    """
    latest = latest_publication(spark, root)
    known = [(r.member, r.column, T.DataType.fromDDL(r.type)) for r in spark.read.parquet(latest.path).orderBy("place").collect()] if latest else []
    new = [m for m in found if m[0] not in {k[0] for k in known}]
    names = named_apart([name for name, _ in new], taken + [column for _, column, _ in known])
    known += [(name, names[name], kind) for name, kind in new]
    if new:
        rows = [(i, member, column, kind.simpleString()) for i, (member, column, kind) in enumerate(known)]
        publish_snapshot(spark.createDataFrame(rows, "place int, member string, column string, type string"), root)
    return known


def append_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Good JSON payloads as documents with an inferred schema (union of top-level members)."""
    return json_documents(message_rows(spark, folder, ()), job_folder(spark, "json-members"))


def json_documents(decoded: DataFrame, root: str) -> DataFrame:
    """Documents of decoded messages (``partition, offset, raw, ok``); ``root`` keeps the register of their columns."""
    rows = decoded.filter("ok").select("partition", "offset", F.try_parse_json(F.col("raw")).alias("_v"))
    # Known members have their declared types whatever the messages hold; others follow by name.
    found = DECLARED_MEMBERS + [m for m in infer_members(rows) if m[0] not in dict(DECLARED_MEMBERS)]
    members = registered_members(rows.sparkSession, root, found, ["partition", "offset"])
    return rows.select("partition", "offset", *[member_column(F.col("_v"), name, kind).alias(column) for name, column, kind in members])


def log_messages_upsert_to_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed good messages consumed as a checkpointed stream and upserted into a collection keyed
    by record key, in log order (timestamp, partition, offset): each field keeps its last non-null
    value. The collection is published as a snapshot per batch."""
    return jobs.upsert_messages_stream(spark, table_path(folder, "log_records"),
                                       job_folder(spark, "message-collection"))


def upserted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The same collection computed in one batch pass over the log."""
    good = good_messages(spark, folder).filter(F.col("key").isNotNull()).withColumn("id", utf8("key"))
    order = F.struct("timestamp", "partition", "offset")

    def last_set(field: str):
        present = F.col(field).isNotNull()
        return F.max_by(F.when(present, F.col(field)), F.when(present, order)).alias(field)

    return good.groupBy("id").agg(
        last_set("title"), last_set("body"),
        F.max_by(F.struct(F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset")),
                 order).alias("_last")).select("id", "title", "body", "_last.*")
