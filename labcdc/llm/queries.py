"""The corpus operators applied to a folder of tables, one function of ``(spark, tables)`` each.

Texts are reported as digests and counts, so results stay small beside the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcdc.llm import leaks, lines, packing, pages, passages, phrases, quality, scoring, search, sharding, simhash
from labcdc.llm.text import LAST_ID
from labcdc.session import materialized


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines, lines dropped as repeats of another document, digest of what stays."""
    marked = lines.mark_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))
    return marked.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "utf-8"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the quality measures, the base rule's result and the final verdict."""
    docs = _table(spark, tables, "documents").select("doc_id", "lang", "text")
    measures = quality.measured(docs).select("row.doc_id", quality.stratum(F.col("row.lang")).alias("stratum"),
                                             *quality.MEASURES, "base_failed")
    measures = materialized(measures)
    cutoffs = quality.certified_cutoffs(quality.good_holdout(measures, _table(spark, tables, "labels")))
    return measures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           quality.verdict(measures, cutoffs).alias("kept"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Per piece of a document: its tokens' place in the packed training sequences."""
    return packing.pack(_table(spark, tables, "documents"), packing.default_ranks())


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.document_groups(_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per document and benchmark item: the passage of the item that the document holds."""
    found = leaks.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), F.nullif("item_id", F.lit(LAST_ID)).alias("item_id"), "equal_words", "position")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Per web page: its article's text and length."""
    found = pages.extract(_table(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def shard_places(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its shard out of eight of nearly equal bytes, and its slot there."""
    placed = sharding.assign_shards(_table(spark, tables, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words removed as part of an earlier document's passage, digest of what stays."""
    cut = passages.drop_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "utf-8"), 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its log10 probability under the word model and the recurrent model."""
    return scoring.score(_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten rows with the highest inner products for every hundredth vector."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding")
    return search.nearest(vectors, vectors.where("vec_id % 100 = 0")).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Per language: the 2000 phrases of two and three words that stick together most."""
    return phrases.best_phrases(_table(spark, tables, "documents")).withColumn("rank", F.col("rank").cast("long"))
