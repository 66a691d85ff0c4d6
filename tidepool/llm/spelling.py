"""Group spelling variants of words by frequent words that differ in one letter.

Of two words that differ in one letter, inserted, deleted or replaced, one half of the shorter matches exactly. So
words meet by each half in turn: all words that may share one form an index, which finds those that begin with a
word's half and go on with one difference. For second halves, words are read backwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import text_bytes
from tidepool.llm.fm_index import WordIndex, one_more_or_changed
from tidepool.llm.saving import saved, written

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is so many times as frequent as its variant.
TIMES = 5
#: Words are runs of ASCII letters and of U+00C0 to U+00FF.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAIR = "word string, near string, near_n long"


def runs_of(text: Column) -> Column:
    """All runs of letters, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(f"({WORD})"), 1)


def with_slips(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", every: int = 199) -> DataFrame:
    """(word, n) of all runs of letters, of which one document in `every` lacks a letter in a given word.

    Such slips, chosen by the CRC-32 of `<id>:<word>`, are known typing errors to measure the grouping by.
    """
    runs = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"), F.explode(runs_of(F.col(f"`{text_col}`").cast("string"))).alias("run"))
    h, at = F.crc32(F.concat("id", F.lit(":"), "run")), F.col("at").cast("int")
    slipped = runs.withColumn("h", h).withColumn("at", F.col("h") % F.length("run")).select(
        F.when(F.col("h") % every == 0, F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, F.length("run")))).otherwise(F.col("run")).alias("word"))
    return slipped.groupBy("word").agg(F.count("*").alias("n"))


def find_near(batches):
    """Pairs of words that share a half and differ in one letter in the other, each way round."""
    batches = list(batches)
    table = pa.Table.from_batches(batches) if batches else pa.table({"backward": pa.array([], pa.bool_())})
    for backward in (False, True):
        rows = table.filter(pa.compute.equal(table["backward"], backward))
        if rows.num_rows:
            yield from pairs_in(rows).to_batches()


def pairs_in(table: pa.Table) -> pa.Table:
    # Letters up to U+00FF are one byte each.
    words = [w.encode("latin-1")[::-1 if back else 1] for w, back in zip(table["word"].to_pylist(), table["backward"].to_pylist())]
    # A word may be here for several of its halves.
    distinct, first = np.unique(np.array(words, object), return_index=True)
    index = WordIndex(*text_bytes(pa.array(distinct.tolist(), pa.binary())))
    asks = np.flatnonzero(table["asks"].to_numpy())
    letters, bounds = text_bytes(pa.array([words[i] for i in asks], pa.binary()))
    pattern, found = one_more_or_changed(index, letters, bounds, np.diff(bounds) // 2)
    rows = np.unique(np.stack([asks[pattern], first[found]], axis=1), axis=0)
    one, other = np.concatenate([rows, rows[:, ::-1]]).T
    return pa.table({"word": table["word"].take(pa.array(one)), "near": table["word"].take(pa.array(other)), "near_n": table["n"].take(pa.array(other))})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of all pairs of words, at least 4 letters long, that differ in one letter; each way round."""
    size, half = F.length("word"), F.col("half").cast("int")
    # A word asks with half its letters, and is found by words as long as itself or one letter shorter.
    keyed = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    keyed = keyed.withColumn("half", F.explode(F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)))))
    keyed = keyed.select("word", "n", "backward", (half == F.floor(size / 2)).alias("asks"),
                         F.when(F.col("backward"), F.right("word", half)).otherwise(F.left("word", half)).alias("key"))
    buckets = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(buckets, "backward", "key").mapInArrow(find_near, PAIR).distinct()


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word of (word, n) that is long and frequent enough.

    The form is the most frequent word that differs in one letter, the first in code-point order among equals, if it
    is `times` as frequent; else null. The root is where forms lead in the end, or the word itself. Words hold
    letters up to U+00FF, once each; nulls are left out. `least_letters` is at least 4.
    """
    words = written(words.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("most"))
    most_n = -F.col("most.col1")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                    F.when(most_n >= times * F.col("n"), F.struct(F.col("most.near").alias("form"), most_n.alias("n"))).alias("to"))
    found = saved(found.select("word", F.col("to.form").alias("form"), "n", "n_near", F.col("to.n").alias("form_n")))
    return found.join(roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(found: DataFrame) -> DataFrame:
    """(word, root) of words with a form. Each round doubles the steps, and each step leads to a more frequent word."""
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents with their forms; known slips are added to the texts first."""
    return group_spellings(with_slips(spark.read.parquet(f"{folder}/documents.parquet")))
