"""Near-duplicate documents by bottom-k sketches from a single hash function.

A document's set of word shingles is hashed once; the k smallest hashes are its
sketch.  Documents that retain the same hash meet in that hash's inverted list.
Lists are kept in the order of the hashes that follow in the sketch, so
documents that share most of their text are neighbours there, and each meets
only its next few neighbours: a list of m documents gives a multiple of m
pairs, not m squared.  Similar documents share most retained hashes, so they
get this chance many times over, in lists with other companions.  In a second
pass each document meets the one of every list that resembles its neighbours
most, which is how heavily edited copies find the middle of a large group.

The sketch of the union of two documents estimates their similarity and drops
pairs that cannot reach the threshold.  The rest is decided on full sets.

In a list with more documents than each one meets, a link can be missed.  The
documents mostly in such lists are therefore searched once more, by a join that finds
every link between groups that are still apart (`crowd_pairs`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.bloom import rows_with_keys
from supplyspark.llm.components import connected_components
from supplyspark.llm.text import bind, lower_ascii, sample_rows, words
from supplyspark.session import checkpoint_root

FOLLOWING = 3  # hashes after a list's own by which the list is ordered
MISS = 1e-8  # chance of missing a link that is small enough to need no second search
COUNTED_SETS = 20_000  # sets in which common shingles are counted, about
COMMON_SHINGLES = 1 << 18  # common shingles whose counts are known to every task, at most


@dataclass(frozen=True)
class Similarity:
    """words: length of a shingle; percent: least Jaccard similarity of a link.
    sketch: hashes retained; lists: how many of them, from the smallest, have inverted lists;
    neighbours: how many companions a document meets in each list; slack: how far the estimate may
    fall below the threshold, five standard errors of a sketch of 64."""

    words: int = 5
    percent: int = 80
    sketch: int = 64
    lists: int = 16
    neighbours: int = 4
    slack: float = 0.25


def shingle_hashes(text: Column, size: int) -> Column:
    """Sorted hashes of the distinct runs of `size` words; a shorter text is one run, an empty one has none."""
    def runs(tokens: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.element_at(tokens, (i + j).cast("int")) for j in range(size)])
        return (F.when(F.size(tokens) >= size, F.transform(F.sequence(F.lit(1), F.size(tokens) - size + 1), run))
                .when(F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(F.array().cast("array<bigint>")))

    return F.sort_array(F.array_distinct(bind(words(lower_ascii(text)), runs)))


def find_near_copies(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Groups of near-duplicates among `documents` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (doc_id is component_id).

    Two documents are linked if 100 * |both| >= percent * |either|, counted on
    their full sets.  NULL, empty and blank texts have no shingles and no
    links.  Documents with equal sets are linked without a search, however many
    they are.  Rows without a doc_id are left out, and rows that repeat a doc_id belong to one group.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = texts.select("doc_id", shingle_hashes(F.col("text"), similarity.words).alias("set"))
    sketches = hashed.select("doc_id", F.size("set").cast("long").alias("n_shingles"), F.xxhash64("set").alias("set_id"),
                             F.xxhash64(F.lit("again"), "set").alias("set_check"),
                             F.slice("set", 1, similarity.lists + FOLLOWING).alias("smallest"),
                             F.transform(F.slice("set", 1, similarity.sketch), lambda h: F.shiftright(h, 32).cast("int"))
                             .alias("sketch")).checkpoint()
    same = ["set_id", "set_check", "n_shingles"]
    distinct = sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("doc_id", "smallest", "sketch")).alias("first")).select(*same, "first.*").checkpoint()
    pairs = estimated_pairs(distinct.select("doc_id", "n_shingles", "smallest", "sketch"), similarity).checkpoint()
    groups = _linked_groups(pairs, crowded_documents(distinct, similarity).checkpoint(), texts, similarity)
    members = distinct.select(*same, "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("group_id"))
    grouped = sketches.select("doc_id", *same).join(members, same, "left")
    component = F.coalesce("group_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def estimated_pairs(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs (a, b, estimate) of documents that may be similar enough.

    `sketches` has doc_id, n_shingles, smallest (the first hashes, for the lists)
    and sketch (upper halves of all retained hashes, for the estimate).
    """
    entry = F.posexplode(F.slice("smallest", 1, similarity.lists)).alias("at", "value")
    following = [F.try_element_at("smallest", F.col("at") + 2 + i).alias(f"next{i}") for i in range(FOLLOWING)]
    order = ["value", *(f"next{i}" for i in range(FOLLOWING)), "doc_id"]
    lists = sketches.select("doc_id", "n_shingles", "smallest", entry).select("value", *following, "doc_id", "n_shingles")
    met = (lists.repartitionByRange(*order).sortWithinPartitions(*order).select("value", "doc_id", "n_shingles")
           .mapInArrow(_neighbours(similarity), "a long, b long").distinct())
    near = _similar(met, sketches, similarity).checkpoint()
    weights = (near.select(F.explode(F.array("a", "b")).alias("doc_id"), "estimate")
               .groupBy("doc_id").agg(F.sum("estimate").alias("weight")))
    centres = (lists.select("value", "doc_id", "n_shingles").join(weights, "doc_id").groupBy("value")
               .agg(F.max(F.struct("weight", "doc_id", "n_shingles")).alias("top"))
               .select("value", F.col("top.doc_id").alias("centre"), F.col("top.n_shingles").alias("n_centre")))
    fits = 100 * F.least("n_shingles", "n_centre") >= similarity.percent * F.greatest("n_shingles", "n_centre")
    central = lists.select("value", "doc_id", "n_shingles").join(centres, "value").where(fits & (F.col("doc_id") != F.col("centre"))).select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    return near.union(_similar(central.join(near, ["a", "b"], "left_anti"), sketches, similarity))


def _similar(pairs: DataFrame, sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose union sketch allows for a link, with the estimate."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    least = similarity.percent / 100
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, similarity.sketch)
    estimate = bind(union, lambda u: F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), u)) / F.size(u))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", estimate.alias("estimate")).where(F.col("estimate") >= least - similarity.slack))


def _neighbours(similarity: Similarity):
    """Pairs of each sorted row with the next ones that have the same value, if their sizes allow for a link."""
    reach = similarity.neighbours

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            kept = rows.shape[1]
            rows = np.concatenate([rows, [c.to_numpy() for c in batch.columns]], axis=1)
            values, ids, sizes = rows
            found = []
            for step in range(1, reach + 1):
                few, many = np.minimum(sizes[:-step], sizes[step:]), np.maximum(sizes[:-step], sizes[step:])
                at = np.flatnonzero((values[step:] == values[:-step]) & (100 * few >= similarity.percent * many))
                at = at[at + step >= kept]
                found.append(np.stack([ids[at], ids[at + step]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            rows = rows[:, -reach:]

    return pair


def crowded_documents(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """doc_id of the documents that may have missed a link because their lists are too long for all members to meet.

    In its short lists a document meets everyone.  A similar document it did not meet would have to lack
    all those shingles, each with a chance of 1 - percent / 100 at most, so enough short lists rule it out.
    """
    lists = sketches.select("doc_id", F.explode(F.slice("smallest", 1, similarity.lists)).alias("value"))
    crowds = lists.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > similarity.neighbours + 1)
    long = lists.join(crowds, "value", "left_semi").groupBy("doc_id").agg(F.count(F.lit(1)).alias("long"))
    short = F.least(F.col("n_shingles"), F.lit(similarity.lists)) - F.col("long")
    return (sketches.select("doc_id", "n_shingles").join(long, "doc_id")
            .where(F.pow(F.lit(1 - similarity.percent / 100), short) > MISS).select("doc_id"))


def crowd_pairs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """All pairs (a, b) of different groups in `sets` (doc_id, group_id, set) that may be similar enough.

    With all sets in one order, similar sets share a shingle near the start of both: after the first
    shared one, enough must be left in each.  Common shingles come last in the order, so a
    passage that many documents share brings none of them together.  The counts behind the order
    come from a sample; they decide how many pairs are compared, never which links are found.
    The largest group at a shingle meets only the others there, so its size counts once, not squared.
    """
    spark, percent = sets.sparkSession, similarity.percent
    counts = (sample_rows(sets, COUNTED_SETS).select(F.explode("set").alias("shingle")).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("n")).where("n > 2").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas().sort_values("shingle"))
    common = spark.sparkContext.broadcast((counts["shingle"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.int64)))
    starts = sets.select("doc_id", "group_id", "set").mapInArrow(
        _set_starts(common, percent), "doc_id long, group_id long, size long, shingle long, remaining long")
    largest = (starts.groupBy("shingle", "group_id").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
               .agg(F.max(F.struct("n", "group_id"))["group_id"].alias("largest"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("shingle", "largest"))
    met = starts.join(largest, "shingle").select(*starts.columns, (F.col("group_id") == F.col("largest")).alias("in_largest")).checkpoint()
    side = lambda rows, name: rows.select("shingle", "in_largest", *[F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "group_id", "size", "remaining")])
    # The smaller set of a pair shares more of itself, so fewer of its shingles can be the first shared one.
    small = met.where((100 + percent) * F.col("remaining") >= 2 * percent * F.col("size")).withColumn(
        "in_largest", F.explode(F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    enough = (100 + percent) * F.least("remaining_a", "remaining_b") >= percent * (F.col("size_a") + F.col("size_b"))
    return (side(small, "a").join(side(met, "b"), ["shingle", "in_largest"])
            .where((F.col("size_a") <= F.col("size_b")) & (F.col("group_id_a") != F.col("group_id_b")) & enough)
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())


def _set_starts(common: Broadcast, percent: int):
    """The shingles of each set that can be the first it shares with a similar one, and how many remain from there on."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for batch in batches:
            ids, groups, sets = batch.columns
            sizes, shingles = pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.int64), sets.flatten().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.searchsorted(known, shingles)
            hit = np.flatnonzero(at < len(known))
            hit = hit[known[at[hit]] == shingles[hit]]
            n = np.zeros(len(shingles), dtype=np.int64)
            n[hit] = counts[at[hit]]
            shingles = shingles[np.lexsort((shingles, n, row))]
            remaining = np.cumsum(sizes)[row] - np.arange(len(row))
            first = np.flatnonzero(100 * remaining >= percent * sizes[row])
            of = row[first]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(of)), groups.take(pa.array(of)), pa.array(sizes[of]), pa.array(shingles[first]), pa.array(remaining[first])],
                ["doc_id", "group_id", "size", "shingle", "remaining"])

    return start


def _linked_groups(pairs: DataFrame, crowded: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Components of the pairs that full sets confirm, and of all links among the `crowded` documents.

    Each document is first compared with its most similar partner only.  Pairs
    that this already joins need no comparison, so large groups of
    near-copies cost about one comparison per document.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(crowded).distinct()
    sets = rows_with_keys(texts, "doc_id", ids).select(
        "doc_id", shingle_hashes(F.col("text"), similarity.words).alias("set")).checkpoint()
    partner = lambda own, other: pairs.select(F.col(own).alias("own"), F.struct(F.col("estimate"), (-F.col(other)).alias("minus")).alias("with"))
    best = partner("a", "b").union(partner("b", "a")).groupBy("own").agg(F.max("with").alias("with")).select(
        F.least("own", -F.col("with.minus")).alias("a"), F.greatest("own", -F.col("with.minus")).alias("b")).distinct()
    links = _confirmed(best, sets, similarity).checkpoint()
    groups = connected_components(links)
    place = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    apart = (pairs.select("a", "b").join(place("a"), "a", "left").join(place("b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
             .join(best, ["a", "b"], "left_anti"))
    groups = connected_components(groups.toDF("a", "b").union(_confirmed(apart, sets, similarity)))
    crowd = (sets.join(crowded, "doc_id", "left_semi").join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"), "set"))
    return connected_components(groups.toDF("a", "b").union(_confirmed(crowd_pairs(crowd, similarity), sets, similarity)))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(100 * both >= similarity.percent * either).select("a", "b"))
