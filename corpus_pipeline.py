"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables)``: ``docs`` is what the
stage before it kept, ``tables`` the folder of input tables.  The last stage
returns the packed pieces; the others return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labcdc.llm import leaks, lines, packing, quality, simhash
from labcdc.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that fail the base rule or a certified cutoff go."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lines that an earlier document already has are taken out."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The remaining documents as pieces of packed sequences."""
    return packing.pack(docs, packing.default_ranks())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the documents of ``tables``; each result is written as Parquet and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
