"""Ready-to-run text jobs ``(spark, data_dir) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm import alignment, bpe, decontamination, html_extraction, line_dedup, merkle, ngram_join, ngram_model, packed_tokens, quality, repeated_text, topk
from segmentkit.store import checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, by default the byte-level one, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many documents: ``doc_id, text, lines_removed``."""
    return line_dedup.drop_boilerplate_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def top_k_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors, by integer inner product, of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), topk.integer_weights(F.col("embedding")).alias("weights"))
    return topk.most_similar(vectors.where("id % 50 = 0"), vectors)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade (0 toxic, 1 poor, 2 good), its chance of being good, and whether to keep it."""
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, _table(spark, data_dir, "labels"))
    graded = quality.grade_documents(documents.select("doc_id", "text"), model)
    return graded.select("doc_id", "expected_grade", "good_probability", (F.col("good_probability") >= quality.KEEP_PROBABILITY).alias("kept"))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the share of the item found."""
    return decontamination.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text for every document."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), vocabulary_file())


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the session's checkpoint directory, which every machine of the cluster can reach."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def lm_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them; ``held_out`` marks the others."""
    fifth = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", (fifth == 1).alias("held_out"))
    model = ngram_model.train(documents.where("not held_out"), shared_folder(spark, "pair-model"))
    return ngram_model.score_texts(documents, model)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, by a model trained on pages that mark their article."""
    pages = _table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(pages, html_extraction.fit_on_marked_pages(pages))


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 of their four-word shingles."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"), 4, 85)


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    return repeated_text.removal_digests(_table(spark, data_dir, "documents"), shared_folder(spark, "anchors"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, compared with the whole corpus."""
    files = vocabulary_file(), vocabulary_file("piece_bpe_32k.model")
    return alignment.alignment_profile(_table(spark, data_dir, "documents"), shared_folder(spark, "alignment"), *files)


def packed_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all documents as packed token ids, and gives place, length and checksum of each as read back."""
    files = packed_tokens.write_packed(_table(spark, data_dir, "documents"), shared_folder(spark, "packed-tokens"), vocabulary_file("word_bpe_49k.json"), end=1)
    return packed_tokens.document_checksums(files)


def dataset_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, one subtree per language, and each document's proof.

    To show that proofs find changes, a third of the documents (by their ids' checksums) are proved as if
    their text had been turned to lower case.
    """
    documents = _table(spark, data_dir, "documents")
    row = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle.row_digest([*(row | {"text": lowered}).values()]))
    leaves = documents.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), merkle.row_digest([*row.values()]).alias("leaf"), changed.alias("changed"))
    return merkle.manifest(leaves, shared_folder(spark, "manifest")).withColumnRenamed("id", "doc_id")
