"""Mix sources to target weights by Pareto order sampling.

A source whose target is a multiple of its size gives whole copies of all its documents. For the rest, each
document has inclusion odds, and documents are ranked by random odds divided by them. The first ones in this
order that fill the rest are taken once more. The place of the cut is found from sums over narrow ranges of
ranks, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.saving import saved

#: A source may be repeated so many times.
MOST_COPIES = 3
RANGES = 1 << 14
#: Targets of more sources than this are joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 10_000
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rank(doc_id: Column, size: Column, mean_size: Column, rest: Column) -> Column:
    """Random odds over inclusion odds, squeezed into 0 to 1 in the same order.

    A document's odds are those of the share that is wanted, more for short and less for long documents: one long
    repeat costs the variety of many short ones.
    """
    share = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(SEED)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = rest / (1 - rest) * F.pow(mean_size / F.greatest(size, F.lit(1)), F.lit(0.25))
    order = F.try_divide(share / (1 - share), odds)  # null where nothing more is wanted
    return order / (1 + order)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source should give, from (source, size) rows.

    Sources in the order of their names, null last, weigh 1, 2, 3, 1 and so on, and share the sum of all sizes.
    A target stops at 3 times its source's size; what is over goes to the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    # There is a row a source from here on.
    named = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    most = MOST_COPIES * F.col("source_size")
    by_fill = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(after)
    filled = named.withColumn("level", level).withColumn("open", most >= F.col("level") * F.col("weight"))
    # The first source in this order that stays under its limit sets the level for all after it.
    level = F.min(F.when(F.col("open"), F.struct(most / F.col("weight"), F.col("level")))).over(everything)["level"]
    target = F.least(most.cast("double"), F.coalesce(level * F.col("weight"), most.cast("double")))
    return filled.select("source", "source_size", "mean_size", target.alias("target"))


def copies(sized: DataFrame) -> DataFrame:
    """A row for each source: whole copies of its documents, and up to which rank they are taken once more."""
    times = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    targets = source_targets(sized).withColumn("whole", F.floor(times + 1e-9)).withColumn("rest", F.greatest(times - F.col("whole"), F.lit(0.0)))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    ranked = join_sources(sized, targets.where("rest > 0")).withColumn("rank", rank(F.col("id"), F.col("size"), F.col("mean_size"), F.col("rest")))
    ranked = ranked.select(F.col("source"), F.col("size"), F.col("rank"), wanted.alias("wanted"), F.floor(F.col("rank") * RANGES).alias("range"))
    in_source = Window.partitionBy("source")
    sums = ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    sums = sums.withColumn("until", F.sum("words").over(in_source.orderBy("range")))
    # The range in which the wanted words are reached; of that one alone, documents are looked at.
    cut = sums.where("until >= wanted and until - words < wanted").select("source", "range", (F.col("until") - F.col("words")).alias("before"))
    near = join_sources(ranked, cut, "range").withColumn("until", F.col("before") + F.sum("size").over(in_source.orderBy("rank")))
    last = near.groupBy("source").agg(F.max(F.when(F.col("until") - F.col("size") / 2 <= F.col("wanted"), F.col("rank"))).alias("last"), F.first("range").alias("range"))
    last = last.select("source", F.coalesce("last", F.col("range") / RANGES - 1e-12).alias("last"))
    return join_sources(targets, last, how="left").withColumn("last", F.coalesce("last", F.when(F.col("rest") > 0, 1.0).otherwise(-1.0)))


def join_sources(rows: DataFrame, sources: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Join by source, where null equals null."""
    right = sources.select(*(F.col(c).alias(f"{c} of source") if c in ("source", *also) else F.col(c) for c in sources.columns))
    same = rows["source"].eqNullSafe(right["source of source"])
    for name in also:
        same &= rows[name] == right[f"{name} of source"]
    return rows.join(right, same, how).drop("source of source", *(f"{c} of source" for c in also))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(document, size, source_size, target, copies): `document` is the whole input row, `copies` how often the mix has it.

    Sizes are in words. A null text has size 0, null sources are one source, and equal ids are drawn alike, so
    that reruns agree.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), word_count(F.col(f"`{text_col}`")).alias("size"))
    plan = saved(copies(saved(rows.select("id", "source", "size"))))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    found = join_sources(rows, plan)
    again = F.col("rest") > 0
    again &= rank(F.col("id"), F.col("size"), F.col("mean_size"), F.col("rest")) <= F.col("last")
    return found.select("document", "size", "source_size", "target", (F.col("whole") + F.coalesce(again, F.lit(False)).cast("long")).alias("copies"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
