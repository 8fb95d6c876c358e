"""Prepare a text corpus for training: from raw documents to packed sequences.

``run(spark, source_dir)`` applies the stages in order to the table ``documents``.  Each stage gets all that the one before kept, as a
stored table, and returns documents with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.llm import jobs, line_dedup, packing, quality, simhash, surrogates


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose quality score reaches the learnt threshold."""
    model = jobs.quality_model(spark, docs, source_dir)
    return docs.where(quality.score(F.col("text"), model) >= model.accept)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that an earlier document, or an earlier place in the same one, has too."""
    deduped = line_dedup.dedup(docs, "doc_id", "text", jobs.stored)
    return deduped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-equal documents, the one with the least id; documents with one id are told apart by their text."""
    mark = F.xxhash64("doc_id", "text")
    prints = jobs.stored(docs.select(F.struct("doc_id", mark.alias("mark")).alias("place"), simhash.fingerprint(F.col("text"), words=3).alias("fingerprint")))
    first = simhash.groups(prints, "place", distance=3).where(F.col("place") == F.col("component_id")).select(F.col("place.mark").alias("__mark")).distinct()
    return docs.withColumn("__mark", mark).join(first, "__mark", "left_semi").dropDuplicates(["__mark"]).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    changed = docs.withColumn("text", surrogates.pseudonymise(F.col("text"), jobs.surrogate_key())["text"])
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next."""
    docs = jobs.table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = jobs.stored(stage(spark, docs, source_dir))
    return docs
