"""Word counts, leaderboards and heavy hitters over the free-text and event-body log topics.

Every job reads each record once (a redelivered ``(topic, partition, offset)`` is dropped), decodes
values as UTF-8 with U+FFFD for invalid sequences, and tokenizes inside Spark's generated code.
Counts aggregate partially before the shuffle, so frequent words cost nothing extra. The two
windowed leaderboards read the log as a stream (``tidepool.streaming.window_rankings``); their batch
plans, with the same rows, are ``window_top_words`` and ``window_top_words_by_letter``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import first_letter, split_tokens, trim_control, utf8, word_tokens
from tidepool.operators.ranking import top_n, two_level_top_n
from tidepool.operators.sketches import heavy_hitters
from tidepool.operators.windows import sliding_aggregate, trailing_aggregate
from tidepool.functions.time import floor_to, instant, micros
from tidepool.plans.common import BODY_TOPIC, TEXT_TOPIC, log, log_path, topic_records
from tidepool.session import job_folder
from tidepool.streaming import window_rankings
from tidepool.sources.logs import distinct_records


def text_lines(spark: SparkSession, folder: str, columns=("timestamp",)) -> DataFrame:
    """Records of the text topic with a non-null value: ``partition, offset, <columns>, line``."""
    recs = topic_records(spark, folder, TEXT_TOPIC, columns)
    return recs.withColumn("line", utf8("value")).drop("value")


def count_tokens(lines: DataFrame, tokens, keys=(), word: str = "word", count: str = "count") -> DataFrame:
    return (lines.select(*keys, F.explode(tokens).alias(word))
            .groupBy(*keys, word).agg(F.count(F.lit(1)).alias(count)))


def normalize_message_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each text record as its array of lower-cased ASCII word tokens."""
    return text_lines(spark, folder, ()).select("partition", "offset", word_tokens("line").alias("tokens"))


def network_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count space-separated words over the whole text topic."""
    return count_tokens(text_lines(spark, folder, ()), split_tokens("line", " "))


def log_value_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count identical whole values of the text topic; nothing is tokenized or trimmed."""
    return (text_lines(spark, folder, ()).groupBy(F.col("line").alias("value"))
            .agg(F.count(F.lit(1)).alias("count")))


def body_records(spark: SparkSession, folder: str, keep_null: bool) -> DataFrame:
    recs = topic_records(spark, folder, BODY_TOPIC, (), keep_null_values=keep_null)
    return recs.withColumn("body", trim_control(utf8("value"))).drop("value")


def decode_pushed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Event bodies decoded and stripped of white space and control characters at both ends."""
    return body_records(spark, folder, keep_null=True).select("partition", "offset", "body")


def pushed_body_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and trim event bodies, then count space-separated words."""
    return count_tokens(body_records(spark, folder, keep_null=False), split_tokens("body", " "))


def micro_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Space-separated word counts within each 5-second batch of record time; nothing carries over."""
    lines = text_lines(spark, folder).withColumn(
        "batch_start", instant(floor_to(micros("timestamp"), 5_000_000)))
    return count_tokens(lines, split_tokens("line", " "), keys=["batch_start"])


def trailing_window_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every 20 s, comma-separated word counts over the last 30 s."""
    words = text_lines(spark, folder).select("timestamp", F.explode(split_tokens("line", ",")).alias("word"))
    counts = trailing_aggregate(words, "timestamp", "30 seconds", "20 seconds", ["word"],
                                {"count": F.lit(1)})
    return counts.select("window_end", "word", "count")


def _window_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    words = text_lines(spark, folder).select("timestamp", F.explode(word_tokens("line")).alias("word"))
    return sliding_aggregate(words, "timestamp", "600 seconds", "20 seconds", ["word"], {"count": F.lit(1)})


def window_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 words per 600 s window sliding by 20 s (count descending, then word), in one batch pass."""
    counts = _window_word_counts(spark, folder)
    ranked = top_n(counts, ["window_start"], [F.col("count").desc(), F.col("word")], 5)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")


def window_top_words_by_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 words per first letter in each 600 s window sliding by 20 s, in one batch pass."""
    counts = _window_word_counts(spark, folder).withColumn("letter", first_letter("word"))
    ranked = top_n(counts, ["window_start", "letter"], [F.col("count").desc(), F.col("word")], 3)
    return ranked.select("window_start", "window_end", "letter", F.col("rank").cast("int"), "word", "count")


def word_leaderboard_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 words per 600 s window sliding by 20 s, read from the log as a stream: each window is
    ranked when a batch brings records for it, and again when late ones do. Same rows as ``window_top_words``."""
    return window_rankings.ranked_word_windows(spark, log_path(folder), job_folder(spark, "word-leaderboard"),
                                            size="600 seconds", slide="20 seconds", n=5)


def first_letter_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 words per first letter and 600 s / 20 s window, read from the log as a stream like
    ``word_leaderboard_top5``. Same rows as ``window_top_words_by_letter``."""
    return window_rankings.ranked_word_windows(spark, log_path(folder), job_folder(spark, "letter-leaderboard"),
                                            size="600 seconds", slide="20 seconds", n=3, by_letter=True)


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return count_tokens(text_lines(spark, folder, ()), word_tokens("line"))


def two_level_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Global top 20 words, ranked within hash buckets first."""
    ranked = two_level_top_n(word_totals(spark, folder), "word", [F.col("count").desc(), F.col("word")], 20)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, from mergeable Misra-Gries summaries."""
    words = text_lines(spark, folder, ()).select(F.explode(word_tokens("line")).alias("word"))
    return heavy_hitters(words, "word", support=0.001, error=0.0005)


def top_keys_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 record keys per 10-minute window over all topics, to spot hot producers."""
    recs = distinct_records(log(spark, folder).filter(F.col("key").isNotNull())
                            .select("topic", "partition", "offset", "timestamp", "key"))
    counted = sliding_aggregate(recs.withColumn("key", utf8("key")), "timestamp", "10 minutes",
                                keys=["key"], measures={"records": F.lit(1)})
    ranked = top_n(counted, ["window_start"], [F.col("records").desc(), F.col("key")], 5)
    return ranked.select("window_start", F.col("rank").cast("int"), "key", "records")


# DuckDB statements of the same results over tables registered under their own names.

_TEXT_RECORDS = """
WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", decode(value) AS line
  FROM log_records WHERE topic = 'text-lines' AND value IS NOT NULL)"""

_SPACE_TOKENS = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ' '), ' ') END"""

_COMMA_TOKENS = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ','), ',') END"""

_WORD_TOKENS = "list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '')"

NORMALIZED_TOKENS_SQL = _TEXT_RECORDS + f"""
SELECT "partition", "offset", {_WORD_TOKENS} AS tokens FROM recs"""

SPACE_WORD_COUNTS_SQL = _TEXT_RECORDS + f"""
, words AS (SELECT unnest({_SPACE_TOKENS}) AS word FROM recs)
SELECT word, count(*) AS count FROM words GROUP BY word"""

WHOLE_VALUE_COUNTS_SQL = _TEXT_RECORDS + """
SELECT line AS value, count(*) AS count FROM recs GROUP BY line"""

FIVE_SECOND_BATCH_WORD_COUNTS_SQL = _TEXT_RECORDS + f"""
, words AS (SELECT epoch_ms("timestamp") // 5000 * 5000 AS b, unnest({_SPACE_TOKENS}) AS word FROM recs)
SELECT to_timestamp(b / 1000) AS batch_start, word, count(*) AS count FROM words GROUP BY b, word"""

TRAILING_30S_EVERY_20S_WORD_COUNTS_SQL = _TEXT_RECORDS + f"""
, words AS (SELECT epoch_ms("timestamp") AS ms, unnest({_COMMA_TOKENS}) AS word FROM recs),
ends AS (SELECT word, unnest(range((ms // 20000 + 1) * 20000, ms + 30001, 20000)) AS e FROM words)
SELECT to_timestamp(e / 1000) AS window_end, word, count(*) AS count FROM ends GROUP BY e, word"""

_SLIDING_600_20_COUNTS = _TEXT_RECORDS + f"""
, words AS (SELECT epoch_ms("timestamp") AS ms, unnest({_WORD_TOKENS}) AS word FROM recs),
starts AS (SELECT word, unnest(range(ms // 20000 * 20000 - 580000, ms // 20000 * 20000 + 1, 20000)) AS s
           FROM words),
counts AS (SELECT s, word, count(*) AS count FROM starts GROUP BY s, word)"""

WINDOW_TOP5_WORDS_SQL = _SLIDING_600_20_COUNTS + """
SELECT to_timestamp(s / 1000) AS window_start, to_timestamp((s + 600000) / 1000) AS window_end,
       rank::INTEGER AS rank, word, count
FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY count DESC, word) AS rank FROM counts)
WHERE rank <= 5"""

WINDOW_TOP3_WORDS_PER_LETTER_SQL = _SLIDING_600_20_COUNTS + """
SELECT to_timestamp(s / 1000) AS window_start, to_timestamp((s + 600000) / 1000) AS window_end,
       letter, rank::INTEGER AS rank, word, count
FROM (SELECT *, left(word, 1) AS letter,
             row_number() OVER (PARTITION BY s, left(word, 1) ORDER BY count DESC, word) AS rank FROM counts)
WHERE rank <= 3"""

GLOBAL_TOP20_WORDS_SQL = _TEXT_RECORDS + f"""
, words AS (SELECT unnest({_WORD_TOKENS}) AS word FROM recs),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT rank::INTEGER AS rank, word, count
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rank FROM counts) WHERE rank <= 20"""

WINDOW_TOP5_KEYS_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "timestamp", decode("key") AS k
  FROM log_records WHERE "key" IS NOT NULL),
counts AS (SELECT epoch_ms("timestamp") // 600000 * 600000 AS s, k, count(*) AS records FROM recs GROUP BY 1, 2)
SELECT to_timestamp(s / 1000) AS window_start, rank::INTEGER AS rank, k AS "key", records
FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY records DESC, k) AS rank FROM counts)
WHERE rank <= 5"""
