"""The training-data operations applied to the standard tables of a folder.

Each function takes (spark, folder) and returns a lazy DataFrame over all rows
of its table: `documents`, `pages` or `embeddings`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.exact_dedup import find_copies
from supplyspark.llm.importance import resample
from supplyspark.llm.language import identify, train
from supplyspark.llm.licences import scan_licences
from supplyspark.llm.mixing import report_mix
from supplyspark.llm.near_dedup import Similarity, find_near_copies
from supplyspark.llm.nearest import top_k
from supplyspark.llm.packing import pack_documents
from supplyspark.llm.quality import score_documents
from supplyspark.llm.warc import normalise_archives, read_archives, write_archives
from supplyspark.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the first document with the same text."""
    return find_copies(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near-duplicates on runs of four words."""
    return find_near_copies(_table(spark, folder, "documents"), Similarity(words=4))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives seekable and report what they hold."""
    work = scratch_folder(spark, "web-archive")
    write_archives(_table(spark, folder, "pages"), f"{work}/whole")
    normalise_archives(spark, f"{work}/whole", f"{work}/seekable")
    return read_archives(spark, f"{work}/seekable").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every vector whose id is divisible by 50, in steps of 1/256."""
    vectors = _table(spark, folder, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("values"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's part in its language."""
    return score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), "source", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them (held_out) is never learned from."""
    documents = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = train(documents.where(~F.col("held_out")).select("text", "lang"))
    return identify(documents.select("doc_id", "held_out", "text"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1 and report how many words of each the mix holds, and where."""
    return report_mix(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences, each piece with a checksum of its ids."""
    packed = pack_documents(_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(_table(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def default_tokenizer() -> str:
    """The 50,257-entry byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
