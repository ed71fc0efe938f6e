"""Corpus preparation applied to whole tables, one function per operator.

Each function takes the session and the folder with the Parquet tables
``documents``, ``labels``, ``pages`` and ``embeddings``, and returns one row
per input row or piece. Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optionledger.llm import (
    language,
    line_duplicates,
    packing,
    quality_model,
    quality_rules,
    segmentations,
    text_duplicates,
    token_counts,
    url_filter,
    vector_duplicates,
    warc,
)
from optionledger.session import scratch_folder

# Verdicts by host and beginning of the path; the longest rule that fits a URL decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
MAX_TOKENS = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and read every record back."""
    folder = scratch_folder(spark, "archives")
    warc.write_pages(table(spark, tables_dir, "pages"), folder)
    return warc.read_records(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences; a row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "cost")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether it is kept."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    judged = quality_rules.judge_quality(docs.select("doc_id", "text"), docs, labels.where("quality = 1"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    counts = token_counts.token_counts(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
                         "n_chunks")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.filter_urls(table(spark, tables_dir, "pages"), URL_RULES)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings of equal label."""
    return vector_duplicates.link_vectors(table(spark, tables_dir, "embeddings"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = _fold(F.col("doc_id"), 5) == 0
    # A bounded number of labelled ids is chosen first, so texts are not shuffled to find theirs.
    labels = table(spark, tables_dir, "labels").where(~held_out).where("quality in (0, 1)") \
        .select(F.col("doc_id").alias("labelled_id"), "quality") \
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(2 * quality_model.TRAIN_DOCUMENTS)
    labelled = docs.join(F.broadcast(labels), F.col("doc_id") == F.col("labelled_id"))
    model = quality_model.learn_quality(labelled)
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality_model.DECISION).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles of every document and the group of near duplicates it is in."""
    return text_duplicates.text_components(table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled segmentations of every document, with checksums of their ids and of the text they spell."""
    model = vocabulary("piece_bpe_32k.model")
    drawn = segmentations.sample_segmentations(table(spark, tables_dir, "documents"), model, ["doc_id"])
    drawn = drawn.withColumns({"n_pieces": F.size("ids"), "ids_hash": F.xxhash64("ids")})
    decoded = segmentations.decode(drawn, model)
    return decoded.select("doc_id", "sample", "n_pieces", "ids_hash", "log_probability", "inclusion",
                          F.crc32(F.col("decoded").cast("binary")).alias("text_crc32"))


def documents_without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; a checksum stands for each remaining text."""
    kept = line_duplicates.drop_frequent_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
