"""Corpus jobs over a folder of input tables: ``documents``, ``pages``, ``labels`` and ``embeddings``.

Each function takes ``(spark, source_dir)``, applies one operator to its whole table and returns its result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.llm import bpe, exact_search, line_dedup, neighbours, packing, quality, shards, simhash, sketches, surrogates
from supportlake.llm.url_templates import Rule, judge
from supportlake.session import checkpoint_root


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back: later steps start from files."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again; digests of ids and decoded text."""
    trip = bpe.round_trip(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    docs = table(spark, source_dir, "documents").select("doc_id", trip.alias("trip"))
    return docs.select("doc_id", (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"), F.sha2("trip.ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("trip.text", "UTF-8"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document's tokens into sequences of 4,096, padded to that length; one row for each piece."""
    return packed(table(spark, source_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    cut = packing.pieces(F.col("text"), tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)
    parts = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(cut).alias("p")).select(
        "doc_id", "text_hash", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"), "p.doc_tokens"))
    return packing.pack(parts, 4096, ["doc_id", "start", "text_hash"]).drop("text_hash")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into 40 shards whose row counts differ by at most one."""
    dealt = shards.deal(table(spark, source_dir, "documents"), "doc_id", 40)
    data = F.encode("text", "UTF-8")
    return dealt.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints over 3-word shingles link at 3 or fewer differing bits."""
    docs = stored(table(spark, source_dir, "documents").select("doc_id", simhash.fingerprint(F.col("text"), words=3).alias("fingerprint")))
    return simhash.groups(docs, "doc_id", distance=3).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> quality.Model:
    """Learn quality from the labelled documents that aren't held out."""
    labels = table(spark, source_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, labels, "doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality from 0 to 1; 0.3 or more counts as good."""
    docs = table(spark, source_dir, "documents")
    model = quality_model(spark, docs, source_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= model.accept).cast("int"))


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose last quarter is the start of the next document.

    ``near_edited`` and ``near_next`` say how much the document's fingerprint shares with its edited copy's and the next
    document's.
    """
    docs = table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("sketch", sketches.sketch(F.col("text"))).withColumn("text_hash", F.xxhash64("text"))
    rows = sketches.with_next(marked, "doc_id", ["text_hash"], ["text", "sketch"])
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = (rows.withColumn("edited", F.concat(F.col("text").substr(F.lit(1), n - cut), F.col("next_text").substr(F.lit(1), cut)))
              .withColumn("edited_sketch", sketches.sketch(F.col("edited"))))
    return edited.select("doc_id", n.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                         sketches.as_text(F.col("sketch")).alias("fingerprint"), sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                         sketches.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                         sketches.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


#: Which hosts and sections may be crawled.
CRAWL_RULES = [Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False), Rule("com/fr/", True), Rule("com/de/", False)]


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by the crawl rules, and by its host's path templates where no rule fits."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return judge(pages, "url", CRAWL_RULES, stored).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of each one whose id is divisible by 20."""
    return neighbours.search(table(spark, source_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20, stored)


def best_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best other embeddings, by exact inner product of components in whole 256ths, of each one whose id is divisible by 50."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.forall("embedding", finite))
    whole = rows.withColumn("embedding", F.transform("embedding", lambda x: F.floor(256 * x)))
    return exact_search.search(whole, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5, stored)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that repeat or nearly repeat an earlier line."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup(docs, "doc_id", "text", stored)


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    The secret key is the environment variable ``SURROGATE_KEY``; without it, surrogates follow from a public key and only suit trials.
    """
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return docs.withColumn("new", surrogates.pseudonymise(F.col("text"), surrogate_key())).select("doc_id", "new.text", "new.entities")


def surrogate_key() -> str:
    return os.environ.get("SURROGATE_KEY", "trial")
