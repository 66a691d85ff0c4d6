"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder), where the folder has the tables, and returns what it keeps. The stages
before the last return the columns of `documents`. `run` writes each result as Parquet in the shared
checkpoint folder and reads it again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.fourier_classifier import fit_quality, score_quality
from tidepool.llm.mixing import mix_sources
from tidepool.llm.near_duplicates import near_duplicate_classes
from tidepool.llm.packing import pack_documents
from tidepool.llm.private_data import fit_span_field, mask_private_data
from tidepool.llm.saving import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs.select(F.struct("*").alias("document"), "text"), model, keep=["document"])
    return scored.where("predicted = 1").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each class of near-duplicates, once. Without an id, all are kept; different
    texts with one id are kept too."""
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null")).select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count the characters again."""
    return mask_private_data(docs, fit_span_field(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of a fixed length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("near-duplicates", keep_one_of_each), ("private data", mask_private), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token sequences of the documents in a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
