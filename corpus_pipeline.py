"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept; `folder` holds the `labels` that the quality stage learns
from.  Between stages the documents are written to the shared checkpoint folder and
read again, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyspark.llm.bloom import rows_without_keys
from supplyspark.llm.exact_dedup import drop_copies
from supplyspark.llm.mixing import mix_documents
from supplyspark.llm.near_dedup import find_near_copies
from supplyspark.llm.packing import pack_documents
from supplyspark.llm.quality import score_documents
from supplyspark.llm.queries import default_tokenizer
from supplyspark.session import scratch_folder
from supplyspark.sources.rows import in_stored_order


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a document without doc_id stays."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = score_documents(docs, labels, host="source", path="lang")
    return rows_without_keys(docs, "doc_id", scores.where("not kept").select("doc_id"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows with equal text, keep one with the smallest doc_id; a document without doc_id stays."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; a document without doc_id stays."""
    return rows_without_keys(docs, "doc_id", find_near_copies(docs).where("not kept").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the weights of their sources, some of them repeatedly, in training order."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and place it in training sequences, in training order."""
    return pack_documents(in_stored_order(docs), default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; returns the pieces of the training sequences."""
    work = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
