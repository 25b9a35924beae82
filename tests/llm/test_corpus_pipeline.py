"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def test_sequences_follow_the_training_order(spark, scratch):
    files = spark.sparkContext.parallelize([range(1500), range(1500, 8000)], 2).flatMap(lambda ids: [(i, "word", "a") for i in ids])
    spark.createDataFrame(files, SCHEMA).write.parquet(f"{scratch}/mix")
    mix = spark.read.parquet(f"{scratch}/mix")
    assert len(mix.inputFiles()) == 2
    packed = corpus_pipeline.pack_sequences(spark, mix, scratch)
    order = [r.doc_id for r in packed.orderBy("sequence_id", "offset").select("doc_id").collect()]
    assert sorted(order) == list(range(8000))
    assert max(abs(place - doc) for place, doc in enumerate(order)) <= 2 * 1024  # pieces that wait at once


def test_mix_takes_documents_without_an_id(spark, scratch):
    rows = [(i if i % 3 else None, f"text {i}", "a") for i in range(60)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert sorted(r.text for r in mixed.collect()) == sorted(text for _, text, _ in rows)


def test_a_document_loaded_twice_is_kept_once(spark, scratch):
    rows = [(1, "one text"), (1, "one  text"), (2, "one text"), (2, "its other text"), (3, "alone"), (None, "alone"), (4, None), (4, "")]
    docs = spark.createDataFrame([(*r, "a") for r in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.STAGES[1][1](spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, (r.text or "").replace("  ", " ")) for r in kept) == [
        (0, "alone"), (1, "one text"), (2, "its other text"), (3, "alone"), (4, "")]


def test_rejected_and_copied_documents_never_reach_a_sequence(spark, scratch):
    """Made-up documents: good and bad wording, an exact copy, a near copy and one without text, which may stay or go."""
    good = [" ".join(f"river{(i * 37 + j * j) % 997}" for j in range(80)) + "." for i in range(40)]
    bad = [" ".join(f"WIN{(i * 31 + j) % 9}!!" for j in range(80 + i)) for i in range(20)]
    rows = [*enumerate(good), *((100 + i, t) for i, t in enumerate(bad)), (200, good[0].replace(" ", "\n")), (201, good[1] + " more"), (202, None)]
    spark.createDataFrame([(*r, "a", "en") for r in rows], f"{SCHEMA}, lang string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1) for i in range(20)] + [(100 + i, 0) for i in range(10)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} - {202} == set(range(40))
