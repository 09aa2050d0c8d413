"""Corpus operators applied to a folder of tables: each job takes the session and the folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import quality_rules, subword_classifier
from faultline.llm.components import components
from faultline.llm.merkle import digest, folded, manifest
from faultline.llm.mixing import Mix, mixed
from faultline.llm.near_duplicates import near_duplicate_classes
from faultline.llm.packing import Packing, packed
from faultline.llm.repeated_passages import repeated_passages
from faultline.llm.staging import Staging
from faultline.llm.token_alignment import aligned, link_scores
from faultline.llm.token_counts import piece_scores, token_counts
from faultline.llm.token_shards import write_shards
from faultline.llm.url_filter import judged_urls
from faultline.llm.vector_search import nearest_neighbours
from faultline.llm.warc import archived
from faultline.llm.wordcolumns import with_blanks_only, word_count

QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame, params: subword_classifier.SubwordClassifier):
    """A classifier of ``labels.quality``, trained without the documents held out for tests."""
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    known = known.where(~held_out(F.col("id")))
    return subword_classifier.fit(docs.select(F.col("doc_id").alias("id"), "text"), known, params)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum is never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, judged by its text alone."""
    docs, params = _table(spark, folder, "documents"), subword_classifier.SubwordClassifier()
    model = quality_model(docs, _table(spark, folder, "labels"), params)
    scored = subword_classifier.score(docs.select("doc_id", "text"), "text", model, params, "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and rule outcomes of every document, and the verdict of the current policy."""
    rows = quality_rules.ledger(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base-1", F.col("failed"))).alias("base_failed"),
        quality_rules.passes("clean-1", F.col("failed")).alias("kept"),
        "n_lines",
        "n_capitals",
        "failed",
    )


def document_mix(docs: DataFrame) -> DataFrame:
    """How often each document enters the mix of sources."""
    staging = Staging(docs.sparkSession, "mix")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return mixed(staging.keep(sizes, "sizes"), Mix(), staging).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of the sources by weight takes from each document."""
    rows = document_mix(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_key() -> Column:
    """A code for an id with its text: rows that repeat both are one document, also where the id is null."""
    return F.xxhash64("doc_id", "text")


def _lengths(docs: DataFrame) -> DataFrame:
    """What packing needs of each document; texts equal but for case and white space are ``duplicates``."""
    text = F.lower("text")  # for both, so that Spark works out once what they share
    content = F.xxhash64(F.replace(with_blanks_only(text), F.lit(" "), F.lit("")))
    return docs.select(
        F.col("doc_id").alias("id"),
        word_count(text).alias("length"),
        "source",
        content.alias("duplicates"),
        document_key().alias("key"),
    )


def document_packing(docs: DataFrame) -> DataFrame:
    """Where the words of each document stand in the training sequences.

    For documents without near-duplicates: only texts that are equal but for case and white
    space, such as copies made by the mix, are kept apart.
    """
    return packed(_lengths(docs), Packing(), Staging(docs.sparkSession, "packing")).withColumnRenamed("id", "doc_id")


def duplicate_clusters(docs: DataFrame, staging: Staging) -> DataFrame:
    """``(id, length, source, duplicates)``, with exact and near copies of a text in one cluster.

    Near-duplicate classes are joined where they hold texts that are equal but for case and white
    space, which near-duplicates compare more strictly.
    """
    classes = near_duplicate_classes(docs.select(document_key().alias("key"), "text"), "key")
    rows = staging.keep(_lengths(docs).join(classes, "key"), "classes")
    equal = rows.where("length > 0").groupBy("duplicates").agg(F.min("class_id").alias("a"), F.max("class_id").alias("z"))
    links = rows.join(equal.where("a < z"), "duplicates").where("a < class_id").select("a", F.col("class_id").alias("b"))
    roots = components(links, staging, "roots").toDF("class_id", "root")
    rows = rows.join(roots, "class_id", "left")
    return rows.select("id", "length", "source", F.coalesce("root", "class_id").alias("duplicates"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with exact and near copies kept apart."""
    staging = Staging(spark, "packing")
    rows = duplicate_clusters(_table(spark, folder, "documents"), staging)
    return packed(rows, Packing(), staging).withColumnRenamed("id", "doc_id")


#: Domains and path starts that are decided without a model.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judged_urls(_table(spark, folder, "pages"), URL_RULES)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    rows = archived(_table(spark, folder, "pages"), Staging(spark, "warc"), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    return rows.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document."""
    return token_counts(_table(spark, folder, "documents"), piece_scores())


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order; one row per sequence written."""
    staging = Staging(spark, "shards")
    return write_shards(_table(spark, folder, "documents"), staging.folder("tokens"), staging)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the manifest, and whether a copy that has been tampered with gives itself away.

    In every fifth copy, by checksum of the id, the capitals A-Z of the text have been lowered.
    """
    docs = _table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    copy = F.when(held_out(F.col("doc_id")), digest(*fields, F.translate("text", capitals, capitals.lower())))
    leaves = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("order"), digest(*fields, "text").alias("digest"), copy.alias("copy")
    )
    rows = manifest(leaves, Staging(spark, "manifest"))
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    rows = rows.select(
        F.col("order").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("copy", "digest"), F.col("proof")).alias("folded_root"),
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are."""
    staging = Staging(spark, "alignment")
    docs = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = aligned(docs, staging).withColumn("groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
    found = staging.keep(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    scores = link_scores(found.select("row", "a", "b", "times"), staging)
    rows = found.select("row", "id", "n_a", "n_b", "n_groups", "groups").join(scores, "row", "left")
    sums = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return rows.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", *sums, F.col("groups").alias("groups_sha256"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a code of what is left without them."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    rows = repeated_passages(docs, Staging(spark, "passages"))
    gone = F.aggregate(F.zip_with("starts", "ends", lambda a, z: z - a), F.lit(0), lambda total, n: total + n)
    return rows.select(F.col("id").alias("doc_id"), "n_words", gone.cast("long").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
