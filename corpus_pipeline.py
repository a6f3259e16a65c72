"""Turns raw documents into token sequences for training, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that repeat benchmark items go, personal data is masked, and what is left is
encoded. Each stage is written in full before the next one reads it, so a lost
executor costs the work of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm import benchmarks, personal_data, pieces, queries, simhash, toxicity
from ratebook.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read like labelled toxic ones."""
    index = queries.toxicity_index(spark, sf_dir, docs)
    return docs.where(toxicity.judgement(F.col("text"), index)["score"] < queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows are told apart by all their columns, so keys may repeat or lack."""
    row = F.xxhash64(*[docs[c] for c in docs.columns])
    groups = simhash.group_near_duplicates(docs.select(row.alias("row"), "text"), shingle=4, distance=4, key="row")
    kept = groups.where("row = component").select(F.col("row").alias("kept_row")).distinct()
    joined = docs.withColumn("row_of_table", row).join(kept, F.col("row_of_table") == F.col("kept_row"))
    # Rows that are alike in every column are copies too.
    first = F.row_number().over(Window.partitionBy("row_of_table").orderBy("row_of_table"))
    return joined.withColumn("row_place", first).where("row_place = 1").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmarks.without_copies(docs, items)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ``ids``, and whether these decode to the text again (``round_trip``)."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = pieces.decode(pieces.encode(docs, model), model)
    return done.withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result stays in the cluster's shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for n, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
