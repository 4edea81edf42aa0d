"""Clean a document collection and pack it into training sequences.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps, with the
columns they came with; the last returns the packed pieces.  An empty table stays empty, and
rows that share an id are kept or dropped together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.llm.decontaminate import contamination
from tallyspark.llm.jaccard_join import similar_groups
from tallyspark.llm.language_id import identify_languages
from tallyspark.llm.line_dedup import dedupe_lines
from tallyspark.llm.packing import pack_documents, tokenizer_file
from tallyspark.session import cut_lineage, job_folder


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that ``docs`` names: those
    without a letter, those for which no language has half of the probability, and those
    whose characters are less than half as likely in their language as in the worst
    hundredth of the documents labelled with it.  Null texts go.  If no document names a
    language, there is nothing to compare with and all stay."""
    if docs.filter("lang is not null and text is not null").isEmpty():
        return docs
    found = cut_lineage(identify_languages(docs, docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    usual = (found.join(docs.select("doc_id", "lang"), "doc_id").filter("lang = lang_pred").groupBy("lang_pred")
             .agg((F.percentile_approx("fit", 0.01) - math.log(2)).alias("least_fit")))
    rejected = (found.join(F.broadcast(usual), "lang_pred", "left")
                .filter("lang_pred = 'und' or score < 0.5 or fit < least_fit").select("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages.  Documents that were nothing else are empty afterwards."""
    return dedupe_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop empty documents, and keep the one with the smallest id of each group of near
    duplicates: texts that share at least 80 hundredths of their 5-word shingles."""
    docs = docs.filter(F.trim("text") != "")
    copies = similar_groups(docs, words=5, percent=80).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.  Null texts hold none."""
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens.  A null text counts as empty."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_language),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    folder = job_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
