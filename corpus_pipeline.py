"""Prepares a corpus of documents for training a language model, in five stages.

Each stage takes the documents that the one before it kept, decides, and returns the
documents that stay (the last one also their tokens). ``run`` stores every stage's
result as Parquet under the session's checkpoint directory and reads it back, so a
failed run loses one stage at most and no plan spans the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm import bpe, decontamination, line_dedup, ngram_join, quality
from segmentkit.llm.jobs import shared_folder, vocabulary_file

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def _with_row(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns, and each document's own ones as a struct ``row``, so that no names clash."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic and poor documents, as graded by a model trained on the labelled ones."""
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = quality.grade_documents(_with_row(docs, "text"), model)
    return graded.where(F.col("good_probability") >= quality.KEEP_PROBABILITY).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that a source repeats on many of its documents, and counts the characters anew."""
    cleaned = line_dedup.drop_boilerplate_lines(_with_row(docs, "source", "text"))
    changed = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": changed}
    return cleaned.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents as ``row``, with their ``text`` and a ``key`` that no two rows share: the id, or a hash where ids are null or repeated.

    Of rows with equal id and text one stays. Hashes lie above all usual ids.
    """
    counts = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    unclear = counts.where("doc_id is null or rows > 1")
    if unclear.isEmpty():
        return _with_row(docs, "text", F.col("doc_id").alias("key"))
    repeated = unclear.where("doc_id is not null").select("doc_id", F.lit(True).alias("repeated"))
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    key = F.when(F.col("doc_id").isNull() | F.col("repeated"), hashed).otherwise(F.col("doc_id"))
    return _with_row(docs, "doc_id", "text").join(repeated, "doc_id", "left").select("row", "text", key.alias("key")).dropDuplicates(["key"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every group of near-duplicates: that with the smallest id.

    Rows whose id is null or repeated count as documents of their own, and stay only if their group has no other.
    """
    keyed = _with_row_keys(docs)
    groups = ngram_join.similar_groups(keyed.select(F.col("key").alias("doc_id"), "text"), SHINGLE_WORDS, SIMILARITY_PERCENT)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(others, "key", "left_anti").select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, exact or edited. Only the text of a row decides, not its id."""
    text = F.xxhash64("text").alias("key")
    found = decontamination.contaminated_documents(docs.select(text.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_row(docs, text).join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Appends each document's token ids."""
    return bpe.encode_texts(docs, vocabulary_file())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the table ``documents`` of a data folder; returns the encoded documents that stay."""
    folder = shared_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
