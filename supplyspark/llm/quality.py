"""Document quality by hierarchical empirical Bayes.

A logistic model turns features of the text into evidence for or against a
document.  The evidence of all documents then sets the expected quality of
each path of a host, of each host and of the whole corpus.  Every level starts
from the one above it: sparse paths lean on their host, sparse hosts on the
corpus, and how much they lean follows from how much sites really differ.  A
document's score combines its own evidence with what the other documents of its
path and host let expect, so its evidence counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.text import sample_rows, words
from supplyspark.session import checkpoint_root

EDGE = 1e-6  # keeps rates away from 0 and 1, where the log odds are infinite


@dataclass(frozen=True)
class QualitySettings:
    """sample: about how many labelled documents the logistic model is fitted on at most.
    threshold: least score of a document that is kept.
    weakest, strongest: bounds of the weight of a prior, counted in documents."""

    sample: int = 20_000
    threshold: float = 0.5
    weakest: float = 1.0
    strongest: float = 1e6


def text_features(text: Column) -> Column:
    """Shares of character kinds, of repeated words and lines, and sizes, over the whole text."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    share = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / length
    tokens, lines = words(text), F.split(text, "\n")
    count = F.greatest(F.size(tokens), F.lit(1))
    return F.array(
        share(r"\p{L}+"), share(r"\p{Lu}+"), share(r"\p{N}+"), share(r"[!?]+"), share(r"[^\p{L}\p{N}\s.,;:!?'-]+"),
        F.size(F.array_distinct(tokens)) / count, F.size(F.array_distinct(lines)) / F.size(lines),
        F.log1p(length / count), F.log1p(count.cast("double")))


def score_documents(documents: DataFrame, labels: DataFrame, host: str, path: str,
                    settings: QualitySettings = QualitySettings()) -> DataFrame:
    """Score every row of `documents` (doc_id, text and the columns named by `host` and `path`).

    `labels` has doc_id and quality (1 good, 0 bad); rows with a NULL in either teach nothing.
    Returns doc_id, host, path, evidence (log likelihood ratio), host_quality and
    path_quality (expected from the site's other documents), score (0 to 1) and kept.

    NULL and empty texts are scored by the same features, all of them 0 or 1 there.  A NULL host or path is a site of
    its own.  Repeated rows are scored alike and count again for their site.  If
    the labels lack one of the two kinds there is no evidence, and every document scores 1 and stays.
    """
    checkpoint_root(documents.sparkSession)
    features = documents.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                                text_features(F.col("text")).alias("features")).checkpoint()
    model = _fit(features, labels, settings)
    if model is None:
        one = F.lit(1.0)
        return features.select("doc_id", "host", "path", F.lit(0.0).alias("evidence"), one.alias("host_quality"),
                               one.alias("path_quality"), one.alias("score"), F.lit(True).alias("kept"))
    weights, intercept, base = model
    odds = sum((F.col("features")[i] * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(float(intercept)))
    judged = features.select("doc_id", "host", "path", odds.alias("odds"), _rate(odds).alias("quality"))
    placed = with_site_quality(judged, settings)
    evidence = F.col("odds") - _odds(F.lit(float(base)))
    score = _rate(evidence + _odds(F.col("path_quality")))
    return placed.select(
        "doc_id", "host", "path", evidence.alias("evidence"), "host_quality", "path_quality",
        score.alias("score"), (score >= settings.threshold).alias("kept"))


def _fit(features: DataFrame, labels: DataFrame, settings: QualitySettings) -> tuple[list[float], float, float] | None:
    """Weights, intercept and share of good documents of a logistic model, or None without both kinds of labels."""
    known = sample_rows(labels.where("doc_id is not null and quality in (0, 1)")
                        .select("doc_id", F.col("quality").cast("double").alias("label")), settings.sample)
    rows = features.join(known, "doc_id").select("label", array_to_vector("features").alias("features")).checkpoint()
    seen = rows.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if seen[0] == seen[1]:
        return None
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
    return list(model.coefficients), model.intercept, seen[2]


def with_site_quality(judged: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """`judged` (host, path, quality and others) with the quality that its site lets expect of each document.

    host_quality and path_quality come from the other documents of the host and
    the path.  Where there are none, they equal the level above; the mean of the corpus is that of all documents.
    """
    total = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("square").alias("square")]
    paths = judged.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quality").alias("good"), F.sum(F.col("quality") ** 2).alias("square")).checkpoint()
    hosts = paths.groupBy("host").agg(*total).checkpoint()
    spread = [F.sum("n").alias("n"), F.sum("good").alias("good"), _between(F.col("good"), F.col("n")).alias("between"),
              _within(F.col("good"), F.col("square"), F.col("n")).alias("within")]
    top, low = hosts.agg(*spread).first(), paths.agg(*spread).first()
    n = top["n"] or 1
    mean = (top["good"] or 0.0) / n
    variance = lambda level: max((level["between"] or 0.0) - mean * mean * n - (level["within"] or 0.0), 0.0) / n
    over_hosts = variance(top)
    over_paths = max(variance(low) - over_hosts, 0.0)
    weigh = lambda spread: min(max(mean * (1 - mean) / max(spread, 1e-12) - 1, settings.weakest), settings.strongest)
    by_host, by_path = weigh(over_hosts), weigh(over_paths)
    sites = (paths.join(hosts.select(F.col("host").alias("of"), F.col("n").alias("host_n"), F.col("good").alias("host_good")),
                        F.col("host").eqNullSafe(F.col("of")))
             .select(F.struct("host", "path").alias("site"), F.struct("n", "good", "host_n", "host_good").alias("sums")))
    others = lambda good, n, weight, above: (F.greatest(F.col(good) - F.col("quality"), F.lit(0.0)) + weight * above) / (F.col(n) - 1 + weight)
    same = judged["host"].eqNullSafe(F.col("site.host")) & judged["path"].eqNullSafe(F.col("site.path"))
    return (judged.join(sites, same)
            .withColumn("host_quality", others("sums.host_good", "sums.host_n", by_host, F.lit(mean)))
            .withColumn("path_quality", others("sums.good", "sums.n", by_path, F.col("host_quality")))
            .drop("site", "sums"))


def _between(good: Column, n: Column) -> Column:
    """Sum of squared site means, each counted once per document."""
    return F.sum(good * good / n)


def _within(good: Column, square: Column, n: Column) -> Column:
    """What chance alone adds to that sum: the variance of documents inside each site."""
    return F.sum(square / n - (good / n) ** 2)


def _odds(rate: Column) -> Column:
    safe = F.least(F.greatest(rate, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(safe / (1 - safe))


def _rate(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))
