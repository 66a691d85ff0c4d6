"""User-document jobs: histograms, filter buckets, any-field search and multi-collection views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import documents as docs
from tidepool.operators.facets import filter_buckets, numeric_histogram
from tidepool.operators.filters import any_field_equals
from tidepool.plans.common import table


def users(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "user_docs")


def numeric_histogram_age(spark: SparkSession, folder: str) -> DataFrame:
    """Ages in buckets of 10, empty buckets between the extremes included."""
    return numeric_histogram(users(spark, folder), "age", 10, 0)


def numeric_histogram_age_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Ages in buckets of 10 shifted by 5."""
    return numeric_histogram(users(spark, folder), "age", 10, 5)


def filter_buckets_users(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for gender 'female', age 30 and addr '12 Elm Row', each bucket named by its field."""
    return filter_buckets(users(spark, folder), {"gender": "female", "age": 30, "addr": "12 Elm Row"})


def filter_any_field_value(spark: SparkSession, folder: str) -> DataFrame:
    """Users with any field equal to the string '1', and separately to the integer 1."""
    df = users(spark, folder)
    as_text = df.filter(any_field_equals(df, "1")).select(F.lit("string_1").alias("probe"), "cid")
    as_int = df.filter(any_field_equals(df, 1)).select(F.lit("int_1").alias("probe"), "cid")
    return as_text.unionByName(as_int)


def union_collections_with_index(spark: SparkSession, folder: str) -> DataFrame:
    """Traces and users as one collection, each row marked with its collection name."""
    tr = table(spark, folder, "trace_docs").select(
        F.lit("trace_docs").alias("_index"), "_id", "name", "contrast_status")
    us = users(spark, folder).select(
        F.lit("user_docs").alias("_index"), F.col("cid").cast("string").alias("_id"), "name", "age")
    return tr.unionByName(us, allowMissingColumns=True).select("_index", "_id", "name", "contrast_status", "age")


def append_mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Traces and users appended into one collection with generated ids; missing fields null."""
    tr = table(spark, folder, "trace_docs").select(
        F.lit("trace_docs").alias("origin"), F.col("_id").alias("origin_id"), "name", "application_name")
    us = users(spark, folder).select(
        F.lit("user_docs").alias("origin"), F.col("cid").cast("string").alias("origin_id"),
        "name", "gender", "age")
    both = docs.append(docs.append(None, tr, F.col("origin"), F.col("origin_id")), us,
                       F.col("origin"), F.col("origin_id"))
    return both.select("_id", "origin", "origin_id", "name", "application_name", "gender", "age")


# DuckDB statements of the same results over tables registered under their own names.

_AGE_HISTOGRAM = """
WITH c AS (SELECT floor((age - {off}) / 10)::BIGINT AS b, count(*) AS doc_count
           FROM user_docs WHERE age IS NOT NULL GROUP BY 1),
r AS (SELECT unnest(range(min(b), max(b) + 1)) AS b FROM c)
SELECT r.b * 10 + {off} AS bucket, coalesce(doc_count, 0)::BIGINT AS doc_count FROM r LEFT JOIN c USING (b)"""

AGE_HISTOGRAM_SQL = _AGE_HISTOGRAM.format(off=0)
AGE_HISTOGRAM_OFFSET_5_SQL = _AGE_HISTOGRAM.format(off=5)

USER_FILTER_BUCKETS_SQL = """
SELECT 'gender' AS bucket, count(*) FILTER (WHERE gender = 'female') AS doc_count FROM user_docs
UNION ALL SELECT 'age', count(*) FILTER (WHERE age = 30) FROM user_docs
UNION ALL SELECT 'addr', count(*) FILTER (WHERE addr = '12 Elm Row') FROM user_docs"""

ANY_FIELD_IS_ONE_SQL = """
SELECT 'string_1' AS probe, cid FROM user_docs WHERE name = '1' OR gender = '1' OR addr = '1'
UNION ALL
SELECT 'int_1', cid FROM user_docs WHERE cid = 1 OR age = 1 OR _version = 1"""

TRACES_AND_USERS_SQL = """
SELECT 'trace_docs' AS _index, _id, name, contrast_status, NULL::INTEGER AS age FROM trace_docs
UNION ALL
SELECT 'user_docs', cid::VARCHAR, name, NULL::INTEGER, age FROM user_docs"""
