"""From raw documents to token ids: language, near-duplicates, repeated passages, benchmark leaks, encoding.

Each stage takes (spark, docs, data_dir) and works on the documents that the stages before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.byte_bpe import encode_documents, vocabulary_model
from shelfwatch.llm.columns import read_table
from shelfwatch.llm.decontamination import contaminated_documents
from shelfwatch.llm.labelled import balanced_sample
from shelfwatch.llm.language_id import identify_languages, language_prototypes
from shelfwatch.llm.simhash import near_duplicates
from shelfwatch.llm.substring_dedup import remove_repeated_passages
from shelfwatch.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in some language; texts that are null or have no letter go."""
    prototypes = language_prototypes(balanced_sample(docs, "lang", "doc_id", 5000))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, prototypes).where("lang_pred <> 'und'").select(*docs.columns)


def row_hashes() -> dict[str, Column]:
    """128 bits that tell a document from all others, also where ids are missing or repeated."""
    return {"_h1": F.xxhash64("doc_id", "text"), "_h2": F.xxhash64(F.lit(7), "text", "doc_id")}


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the least id, or any if none has an id.

    Of repeated rows one stays. Of different texts under one id each is judged by itself.
    """
    hashes = row_hashes()
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *[h.alias(name) for name, h in hashes.items()])
    groups = near_duplicates(docs.select(key.alias("row"), "text"), "row")
    keep = groups.where(" and ".join(f"doc_id.{h} = component_id.{h}" for h in hashes)).select("doc_id._h1", "doc_id._h2").distinct()
    return docs.withColumns(hashes).join(keep, list(hashes), "left_semi").dropDuplicates(list(hashes)).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; n_chars follows the text."""
    cut = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, and no others, whatever their ids."""
    hashes = row_hashes()
    rows = docs.select(F.struct(*[h.alias(name) for name, h in hashes.items()]).alias("row"), "text")
    leaks = contaminated_documents(rows, read_table(spark, data_dir, "benchmark"), "row").select("doc_id.*").distinct()
    return docs.withColumns(hashes).join(leaks.checkpoint(), list(hashes), "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the byte-level BPE ids of each text."""
    return encode_documents(docs, vocabulary_model())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark_leaks", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again by the next stage."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
