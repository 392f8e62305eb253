"""Corpus jobs over stored tables: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from . import (bpe, decontamination, mixing, near_duplicates, page_text, sharding, token_counts, toxicity,
               vector_search, warc)
from .store import load


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with its score and overlaps."""
    items = decontamination.items_of(load(spark, root, "benchmark"))
    return decontamination.contaminated(load(spark, root, "documents"), items)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the captures, and read each back by its URL."""
    pages = load(spark, root, "pages")
    folder = fresh_work_dir(spark, "archives")
    captures = warc.write_archives(pages, f"{folder}/records")
    index = warc.build_index(captures, f"{folder}/index")
    records = warc.read_records(warc.lookup(pages, index))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def count_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its lines.

    The vocabulary is a rank file in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.section_tokens(load(spark, root, "documents"), vocabulary)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    The vocabulary is a tokenizer file in the folder that TOKENIZER_DIR names."""
    documents = load(spark, root, "documents")
    vocabulary = bpe.open_vocabulary(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.decode(bpe.encode(documents, vocabulary), vocabulary).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = load(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    index = vector_search.build_index(vectors, most=6)
    return vector_search.nearest(index, vectors.where("vec_id % 50 = 0"), k=5)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's target."""
    return mixing.assign(load(spark, root, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    classes = near_duplicates.duplicate_classes(load(spark, root, "documents"), shingle_words=3, percent=85)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labels outside a held-out quarter."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(documents, load(spark, root, "labels"))
    return toxicity.score_documents(documents, model).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_articles(load(spark, root, "pages")).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document in a shuffled corpus of eight shards."""
    placed = sharding.shuffle_into_shards(load(spark, root, "documents"), shards=8)
    text = F.coalesce("row.text", F.lit(""))
    return placed.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
