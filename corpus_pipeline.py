"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import jobs, quality_rules, subword_classifier
from faultline.llm.near_duplicates import near_duplicate_classes
from faultline.llm.staging import Staging


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the trained classifier takes for bad ones."""
    params = subword_classifier.SubwordClassifier()
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), params)
    scored = subword_classifier.score(docs, "text", model, params, "_score")
    return scored.where(F.col("_score") >= jobs.QUALITY_THRESHOLD).select(docs.columns)


def quality_policy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a rule of the current policy."""
    return docs.where(quality_rules.passes("clean-1", quality_rules.entry(F.col("text")).failed))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates, and one row of it.

    A document without an id is kept where no other of its class has one.
    """
    keyed = docs.withColumn("_key", jobs.document_key())
    classes = near_duplicate_classes(keyed, "_key")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    first = keyed.select("_key", "doc_id").join(classes, "_key").groupBy("class_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first._key"), "_key").dropDuplicates(["_key"]).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Equal rows are told apart by nothing, so one of them stands for the copies of all.
    """
    rows = docs.withColumn("_row", F.struct(F.col("doc_id"), F.xxhash64(*docs.columns).alias("code")))
    mix = jobs.document_mix(rows.drop("doc_id").withColumnRenamed("_row", "doc_id"))
    copies = mix.groupBy(F.col("doc_id").alias("_row")).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")
    return rows.join(copies, "_row").dropDuplicates(["_row"]).select(*docs.columns, repeated).drop("_copy")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences of a fixed number of words."""
    return jobs.document_packing(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_policy),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Each stage reads what the one before has written."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = staging.keep(stage(spark, docs, sf_dir), f"stage-{place}")
        if place:
            staging.drop(f"stage-{place - 1}")
    return docs
