"""Jobs over text files landed in a directory (one row per line): word counts, tokens, top numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import parse_long, split_tokens
from tidepool.operators.ranking import global_top_n
from tidepool.plans.common import table
from tidepool.session import BROKERS_SETTING, job_folder
from tidepool.sources.tables import table_path
from tidepool.streaming.deliveries import publish_lines
from tidepool.streaming.outside import FolderTable, KafkaTopic

LINES_TOPIC = "landed-lines"


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "landed_lines")


def split_lines_to_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed line as its comma-, space- or tab-separated tokens, case kept."""
    return landed(spark, folder).select("path", "line_no", split_tokens("line", ", \t").alias("tokens")) \
        .withColumn("n_tokens", F.size("tokens").cast("int"))


def file_words(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).select("path", F.explode(split_tokens("line", ",")).alias("word"))


def batch_file_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated word counts per landed file (one file is one batch)."""
    return file_words(spark, folder).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def publish_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every landed line as a message of the topic `landed-lines`, each once across restarts.

    Messages go to the Kafka brokers that ``spark.tidepool.brokers`` names, or else to a log table beside the job's state.
    """
    root = job_folder(spark, "published-lines")
    servers, keys = spark.conf.get(BROKERS_SETTING, None), ["path", "line_no"]
    target = KafkaTopic(servers, LINES_TOPIC, keys, {"path": "string", "line_no": "long"}) if servers else \
        FolderTable(f"{root}/messages", "path STRING, line_no BIGINT, topic STRING, key BINARY, value BINARY", keys)
    return publish_lines(spark, table_path(folder, "landed_lines"), root, LINES_TOPIC, target)


def numbers_file_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest 64-bit integers in the number files; equal values take separate slots."""
    lines = landed(spark, folder).filter(F.regexp_extract("path", r"([^/]*)$", 1).startswith("nums-"))
    values = lines.select(F.explode(split_tokens(F.lower("line"), " ")).alias("token")) \
        .select(parse_long("token").alias("value")).filter(F.col("value").isNotNull())
    top = global_top_n(values, [F.col("value").desc()], 5)
    return top.select(F.col("rank").cast("int"), "value")


# DuckDB statements of the same results over tables registered under their own names.

COMMA_WORD_COUNTS_PER_FILE_SQL = """
WITH w AS (SELECT path, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                                    ELSE string_split(rtrim(line, ','), ',') END) AS word
           FROM landed_lines)
SELECT path, word, count(*) AS count FROM w GROUP BY path, word"""

LINE_TOKENS_SQL = """
SELECT path, line_no, t AS tokens, len(t)::INTEGER AS n_tokens FROM (
  SELECT path, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ', ' || chr(9)) = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(rtrim(line, ', ' || chr(9)), '[, \\t]') END AS t
  FROM landed_lines)"""

TOP5_NUMBERS_SQL = """
WITH tok AS (
  SELECT unnest(CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(l, ' '), ' ') END) AS t
  FROM (SELECT lower(line) AS l FROM landed_lines WHERE regexp_extract(path, '([^/]*)$', 1) LIKE 'nums-%')),
v AS (SELECT try_cast(t AS BIGINT) AS value FROM tok WHERE regexp_full_match(t, '[+-]?[0-9]+'))
SELECT rank::INTEGER AS rank, value FROM (
  SELECT value, row_number() OVER (ORDER BY value DESC) AS rank FROM v WHERE value IS NOT NULL) WHERE rank <= 5"""

MESSAGES_OF_LINES_SQL = """
SELECT path, line_no, 'landed-lines' AS topic, encode('landed-lines') AS "key", encode(line) AS value FROM landed_lines"""
