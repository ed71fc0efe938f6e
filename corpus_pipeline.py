"""From raw documents to packed training sequences, stage by stage.

Documents that fail the quality rules go, then those without a recognisable
language; of each group of near duplicates one stays; the rest is tokenized
and packed. Every stage is written as Parquet before the next one reads it, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionledger.llm import language, packing, quality_rules, text_duplicates
from optionledger.llm.queries import table, vocabulary
from optionledger.session import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged against trusted text among them."""
    # Under other names no column of the documents can meet one of the statistics.
    names = {column: f"_document_{i}" for i, column in enumerate(docs.columns)}
    renamed = docs.withColumnsRenamed(names)
    trusted = table(spark, tables_dir, "labels").where("quality = 1").withColumnRenamed("doc_id", names["doc_id"])
    judged = quality_rules.judge_quality(renamed, renamed, trusted, names["doc_id"], names["text"])
    return judged.where("kept").select(*[F.col(new).alias(old) for old, new in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach."""
    model = language.learn_languages(docs)
    return language.keep_identified(docs, model)


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of repeated rows of that document one stays. Rows without an id all stay.
    """
    groups = text_duplicates.text_components(docs)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_repeated")).count() \
        .where("count > 1").select("_repeated")
    kept = docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    again = kept["doc_id"] == repeated["_repeated"]
    once = kept.join(repeated, again, "left_anti")
    return once.union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the remaining documents, packed into training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
