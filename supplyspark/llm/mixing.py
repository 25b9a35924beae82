"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a share of the mix and a schedule that says how its weight
rises or falls between the start (0) and the end (1) of training.  The integral
of the schedule is the source's cumulative token demand.  Documents of a
source, in a fixed random order and repeated where the target exceeds the
source, supply tokens one after another; inverting the demand gives each copy
the training position at which its tokens are asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.llm.text import word_count
from supplyspark.operators import shuffled
from supplyspark.operators.prefix import running_sum
from supplyspark.session import checkpoint_root
from supplyspark.sources.rows import ROW, locate_rows


@dataclass(frozen=True)
class Curriculum:
    """Weights and schedules, dealt to the sources in code-point order and repeated.

    weights: relative share of the mix.
    ramps: from 1 (all weight at the start, none at the end) over 0 (constant) to -1 (the reverse);
        the weight at time t is the source's mean weight times 1 + ramp * (1 - 2t).
    repeats: how often a document may be taken at most.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    ramps: tuple[float, ...] = (0.5, 0.0, -0.5)
    repeats: int = 3


def source_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """`sources` (source, source_size) with its number, ramp and target size.

    Targets share the total size by weight.  None exceeds `repeats` times its
    source; what such sources leave is shared by weight among the others.  With
    sources in the order in which they reach their limit, the common level per
    unit of weight is the largest that any prefix of full sources leaves.
    The windows hold one row per source.
    """
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                                       ((F.col("number") - 1) % len(values) + 1).cast("int"))
    numbered = (sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                .withColumn("weight", pick(curriculum.weights)).withColumn("ramp", pick(curriculum.ramps))
                .withColumn("limit", F.col("source_size") * F.lit(float(curriculum.repeats))))
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, onward = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (numbered.withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "number", "ramp", "target"))


def plan_mix(documents: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """What the mix takes of each row of `documents` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (of its source), taken
    (words, repeats counted), copies and positions (training position of each copy, 0 to 1).

    A copy is taken if at least half of it lies within the source's target, so
    a source misses its target by half a document at most.  NULL text has no
    words; NULL is a source of its own, last in order.  Documents without words are taken
    like their neighbours and add nothing.  Repeated rows count as rows of their own.  Order within a source comes
    from a hash of doc_id (ties: by the other columns), so reruns agree.
    """
    return _plan(documents, [], curriculum)


def _plan(documents: DataFrame, place: list[str], curriculum: Curriculum) -> DataFrame:
    """The plan of `plan_mix`, with the columns `place` of `documents` in front."""
    checkpoint_root(documents.sparkSession)
    sizes = documents.select(*place, "doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), curriculum).checkpoint()
    known = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        *place, "doc_id", "size", "source_size", "number", "ramp", "target", F.xxhash64("doc_id").alias("place"))
    supply = running_sum(known, ["number"], ["place", "doc_id"], "size", "upto")
    middle = F.col("upto") - F.col("size") / 2
    copies = F.ceil((F.col("target") - middle) / F.when(F.col("source_size") > 0, F.col("source_size")))
    taken = supply.withColumn("copies", F.least(F.greatest(F.coalesce(copies, F.lit(0)), F.lit(0)), F.lit(curriculum.repeats)).cast("int"))
    offset = lambda copy: (middle + copy * F.col("source_size")) / F.col("target")
    positions = F.when(F.col("copies") > 0, F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1), lambda copy: demand_time(offset(copy), F.col("ramp"))))
    return taken.select(*place, "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "copies", F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))


def demand_time(share: Column, ramp: Column) -> Column:
    """The time by which `share` of a source's tokens is asked for: the inverse of (1 + ramp) t - ramp t^2."""
    root = F.sqrt(F.greatest((1 + ramp) * (1 + ramp) - 4 * ramp * share, F.lit(0.0)))
    return 2 * share / (1 + ramp + root)


def mix_documents(documents: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """The mix itself: all columns of `documents`, one row per taken copy, in training order.

    Rows are range-partitioned and sorted by position.  Each row is taken as planned for it, whether its
    doc_id is NULL, repeated or neither: rows and plan are matched by the row's place in its file.
    """
    located = locate_rows(documents)
    return _mix(located, documents.columns, _plan(located, ROW, curriculum)).select("row.*")


def _mix(located: DataFrame, columns: list[str], plan: DataFrame) -> DataFrame:
    """One row (ROW, row, position) per copy that `plan` takes, in training order; `row` holds `columns`."""
    taken = plan.where("copies > 0").select(*ROW, "positions")
    return (located.select(*ROW, F.struct(*columns).alias("row")).join(shuffled(taken), ROW)
            .select(*ROW, "row", F.explode("positions").alias("position"))
            .repartitionByRange(F.col("position"), F.col("row.doc_id")).sortWithinPartitions("position", "row.doc_id"))


def report_mix(documents: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Mix `documents` and count in the mix what it holds of each row; columns as in `plan_mix`.

    size, source_size and target are planned; taken, copies and positions are those of the mixed documents.
    """
    located = locate_rows(documents)
    plan = _plan(located, ROW, curriculum).checkpoint()
    mixed = _mix(located, ["doc_id", "text"], plan).groupBy(*ROW).agg(
        F.sum(word_count(F.col("row.text"))).alias("taken"), F.count(F.lit(1)).cast("int").alias("copies"),
        F.sort_array(F.collect_list("position")).alias("positions"))
    return plan.select(*ROW, "doc_id", "size", "source_size", "target").join(shuffled(mixed), ROW, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("copies", F.lit(0)).alias("copies"), F.coalesce("positions", F.array().cast("array<double>")).alias("positions"))
