"""Importance resampling: draw the documents that look most like a target text collection.

A text becomes its words with single spaces between them.  One regular expression,
searched with overlaps and bounded by lookarounds, then finds every run of
words where it stands, and each run's checksum picks a bucket.  How much more
often a bucket occurs in the target than in the corpus is its gain; a document's
weight is the mean gain of its runs.  Random noise that depends on the document alone turns
the highest scores into a weighted sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.wording import plain_text
from supplyspark.operators import number_rows
from supplyspark.session import scratch_folder


@dataclass(frozen=True)
class Resampling:
    """shortest, longest: words in a run; buckets: 65,536 at most; least_words: shorter documents are never drawn;
    percent: share of the others to draw; seed: changes the draw."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def run_pattern(words: int) -> regex.Pattern:
    """Finds runs of so many words, with overlaps, in a text with single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++" + rb"(?: [^ ]++){%d}" % (words - 1) * (words > 1) + rb"(?![^ ])")


def with_buckets(texts: DataFrame, settings: Resampling) -> DataFrame:
    """Replaces the column `text` by n_words and `runs`: the bucket of every run, two bytes each."""
    if not 0 < settings.buckets <= 1 << 16:
        raise ValueError("there can be 1 to 65,536 buckets")
    rest = [c for c in texts.columns if c != "text"]
    schema = ", ".join([*(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in rest), "n_words long, runs binary"])
    lengths, buckets = range(settings.shortest, settings.longest + 1), settings.buckets

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(n) for n in lengths]
        for batch in batches:
            sizes, runs = [], []
            for text in batch.column("text").to_pylist():
                plain = plain_text(text)
                found = (crc32(m[0]) % buckets for p in patterns for m in p.finditer(plain, overlapped=True))
                runs.append(np.fromiter(found, dtype="<u2").tobytes())
                sizes.append(plain.count(b" ") + 1 if plain else 0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(sizes, pa.int64()), pa.array(runs, pa.binary())],
                                             [*rest, "n_words", "runs"])

    return texts.select(*rest, F.col("text").cast("binary").alias("text")).mapInArrow(scan, schema)


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column `runs`; a partition sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(value, dtype="<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often each bucket occurs in the target, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def resample(documents: DataFrame, target: DataFrame, settings: Resampling = Resampling()) -> DataFrame:
    """Scores all rows of `documents` (doc_id, text) by likeness to `target` (text) and draws the highest.

    Returns doc_id, n_features (runs of words, repeats counted), weight (mean gain,
    rounded down; 0 without any), score (weight and noise) and rank (1, 2, 3 ... for the drawn, else NULL).

    NULL and empty texts have no runs.  Equal scores are ranked by doc_id; a NULL doc_id comes last
    and has no noise, so its score is its weight.  Repeated rows are drawn separately, other columns are ignored.
    What reaches the driver is one count per bucket.
    """
    spark = documents.sparkSession
    stored = scratch_folder(spark, "importance")
    with_buckets(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), settings).write.parquet(stored)
    runs = spark.read.parquet(stored)
    gains = bucket_gains(bucket_counts(runs, settings.buckets), bucket_counts(with_buckets(target.select("text"), settings), settings.buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(value, dtype="<u2") for value in batch.column("runs").to_pylist()]
            weights = [int(gains[r].sum()) // len(r) if len(r) else 0 for r in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(r) for r in own], pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = runs.select("doc_id", "n_words", "runs").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.coalesce(F.floor(-1000 * F.log(-F.log(chance))), F.lit(0))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).cast("long").alias("score"),
                            (F.col("n_words") >= settings.least_words).alias("long_enough"))
    numbered = number_rows(scored, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    drawn = runs.where(F.col("n_words") >= settings.least_words).count() * settings.percent // 100
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
