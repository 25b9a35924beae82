"""Document operations on small made-up rows, against brute force, exact round trips and held-out rows."""

import os
import random
import re
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplyspark.llm.exact_dedup import find_copies, golomb_decode, golomb_encode
from supplyspark.llm.language import FilterSettings, identify, train
from supplyspark.llm.mixing import Curriculum, mix_documents, plan_mix, report_mix
from supplyspark.llm.near_dedup import Similarity, find_near_copies
from supplyspark.llm.packing import Limits, load_encoder, pack_documents
from supplyspark.llm.quality import QualitySettings, score_documents, with_site_quality
from supplyspark.llm.queries import default_tokenizer

# Extra columns have names that the operations use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, key string, row string, hit boolean"


load_encoder_once = cache(load_encoder)


def table(spark, rows):
    return spark.createDataFrame([(*r, "k", None, True) for r in rows], SCHEMA)


def prose(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts: copies, near copies, NULL, empty, blank, very short and very long ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(800)]
    texts = [None, "", "", " \t\n", "one", "ONE ", "one two three", "One  Two\nThree", prose(rng, 30_000, words)]
    for _ in range(30):
        base = prose(rng, 120, words).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(own))
    rows = [(i, t, rng.choice(["a", "a", "b", None]), "en") for i, t in enumerate(texts)]
    return rows, table(spark, rows).repartition(5).cache()


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(0, 2**40)))
def test_golomb_round_trip(values):
    values = np.array(sorted(values), dtype=np.int64)
    assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()


def test_exact_copies_match_brute_force(corpus):
    rows, docs = corpus
    same = defaultdict(list)
    for i, text, *_ in rows:
        same[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    want = {i: (min(ids), len(ids), i == min(ids)) for ids in same.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(docs).collect()} == want


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_match_brute_force(corpus, size):
    rows, docs = corpus
    sets = {}
    for i, text, *_ in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if x]
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = find_near_copies(docs, Similarity(words=size)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_among_documents_that_share_a_passage(spark):
    """Made-up texts: one passage makes up 85% of each, and every text has one near copy."""
    rng, n = random.Random(11), 600
    passage = " ".join(f"p{i}" for i in range(340))
    own = [[f"w{rng.randrange(10**9)}" for _ in range(60)] for _ in range(n)]
    rows = [(i, f"{passage} {' '.join(w)}", "a", "en") for i, w in enumerate(own)]
    rows += [(n + i, f"{passage} {' '.join(w[:-2])} x{i} y{i}", "a", "en") for i, w in enumerate(own)]
    got = find_near_copies(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % n for i in range(2 * n)}


def test_mix_meets_its_targets(corpus):
    rows, docs = corpus
    plan = plan_mix(docs).collect()
    assert len(plan) == len(rows)
    total, sources = sum(r.size for r in plan), defaultdict(list)
    for r in plan:
        sources[(r.source_size, r.target)].append(r)
        assert r.taken <= 3 * r.size and all(0 <= p <= 1 for p in r.positions)
    assert abs(sum(target for _, target in sources) - total) < 1e-6 * total
    for (size, target), own in sources.items():
        assert target <= 3 * size + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own) / 2 + 1
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert sorted((r.doc_id, r.copies) for r in plan_mix(docs, Curriculum()).collect()) == sorted((r.doc_id, r.copies) for r in plan)


def test_mix_report_counts_what_the_mix_holds(corpus):
    _, docs = corpus
    report, plan = report_mix(docs), plan_mix(docs)
    assert report.columns == plan.columns and report.dtypes == plan.dtypes
    rows = lambda table: sorted(map(str, table.collect()))
    assert rows(report) == rows(plan)
    assert report.agg({"copies": "sum"}).first()[0] == mix_documents(docs).count()


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=40)])
def test_packing_keeps_every_token_within_all_limits(corpus, limits):
    rows, docs = corpus
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, pieces, sequences = load_encoder(path), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path.replace(".json", ".tiktoken"), limits, prompt="source").collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, source, _ in rows:
        own = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*encode(source or ""), *encode(text or ""), 0]
        assert sum(r.loss_tokens for r in own) == len(encode(text or "")) + 1
    for own in sequences.values():
        assert sum(r.length for r in own) <= limits.tokens and sum(r.loss_tokens for r in own) <= limits.loss_tokens
        assert len(own) <= limits.segments
        assert sorted(r.offset for r in own) == np.cumsum([0, *[r.length for r in sorted(own, key=lambda r: r.offset)]])[:-1].tolist()


@settings(max_examples=100, deadline=None)
@given(st.text())
def test_both_vocabulary_files_give_the_same_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    both = [load_encoder_once(os.path.join(folder, f"byte_bpe_50k.{kind}")) for kind in ("json", "tiktoken")]
    assert list(both[0](text)) == list(both[1](text))


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    kinds = {"x": ["abra", "kadab", "zorba"], "y": ["öner", "ülmek", "şimdi"]}
    rows = [(prose(rng, rng.randrange(1, 60), w).upper(), lang) for lang, w in kinds.items() for _ in range(60)]
    model = train(spark.createDataFrame([*rows[::2], (None, "x"), ("z", None)], "text string, lang string"), FilterSettings(slots=1 << 14))
    odd = [(None, "und"), ("", "und"), ("12 !?", "und")]
    got = identify(spark.createDataFrame([*rows[1::2], *odd], "text string, truth string"), model).collect()
    assert len(got) == 63 and all(r.lang_pred == r.truth and 0 <= r.score <= 1 for r in got)


def test_a_rare_language_is_learned(spark):
    rows = [("abra kadab zorba", "x")] * 8000 + [("öner ülmek şimdi", "y")] * 20
    model = train(spark.createDataFrame(rows, "text string, lang string"), FilterSettings(sample=60, slots=1 << 14))
    got = identify(spark.createDataFrame([("şimdi öner",), ("zorba abra",)], "text string"), model).collect()
    assert [r.lang_pred for r in got] == ["y", "x"]


def test_quality_of_held_out_documents(spark):
    rng = random.Random(7)
    good, bad = ["river", "stone", "cloud", "mild"], ["BUY!!", "$$$", "WIN!!", "###"]
    rows = [(i, prose(rng, 40, bad if i % 4 == 0 else good), rng.choice(["a", "b", None]), "en") for i in range(200)]
    docs = table(spark, [*rows, (900, None, None, None), (901, "", "a", "en")])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in score_documents(docs, labels, "source", "lang").collect()}
    assert len(kept) == 202 and all(kept[i] == (i % 4 != 0) for i in range(200))
    assert all(r.kept for r in score_documents(docs, labels.where("quality = 1"), "source", "lang").collect())


def test_site_quality_matches_plain_python(spark):
    """Made-up qualities: few and many documents per site, NULL names, and a path of a single document."""
    rng = random.Random(9)
    rate = {(h, p): rng.random() for h in ("a", "b", "c", None) for p in ("x", "y", None)}
    rows = [(i, *site, min(1.0, max(0.0, rng.gauss(rate[site], 0.1)))) for i, site in enumerate(rng.choices(list(rate), k=300))]
    rows.append((300, "alone", "x", 0.01))
    got = with_site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, quality double")).collect()

    mean, limits = np.mean([q for *_, q in rows]), QualitySettings()

    def spread(site):  # variance between sites, less what chance adds
        groups = defaultdict(list)
        for row in rows:
            groups[site(row)].append(row[3])
        between = sum(len(g) * (np.mean(g) - mean) ** 2 for g in groups.values())
        return max(0.0, between - sum(np.var(g) for g in groups.values())) / len(rows)

    over_hosts = spread(lambda r: r[1])
    over_paths = max(0.0, spread(lambda r: r[1:3]) - over_hosts)
    by_host, by_path = (min(max(mean * (1 - mean) / max(v, 1e-12) - 1, limits.weakest), limits.strongest) for v in (over_hosts, over_paths))
    for r in got:
        host = [q for i, h, _, q in rows if h == r.host and i != r.doc_id]
        path = [q for i, h, p, q in rows if (h, p) == (r.host, r.path) and i != r.doc_id]
        of_host = (sum(host) + by_host * mean) / (len(host) + by_host)
        assert r.host_quality == pytest.approx(of_host)
        assert r.path_quality == pytest.approx((sum(path) + by_path * of_host) / (len(path) + by_path))
    assert len(got) == len(rows)


def test_empty_tables(spark):
    docs, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for made in (find_copies(docs), find_near_copies(docs), plan_mix(docs), mix_documents(docs), pack_documents(docs, path),
                 score_documents(docs, labels, "source", "lang"), identify(docs, train(docs.select("text", "lang")))):
        assert made.count() == 0


def test_many_languages_and_one_with_a_single_short_document(spark):
    # Made-up languages: each has its own pair of letters.
    letters = "abcdefghijklmnopqrstuvwxyz"
    spell = lambda i: " ".join([letters[i // 9] * 2 + letters[17 + i % 9] * 2] * 40)
    rows = [(i, spell(i), f"l{i:02d}") for i in range(70) for _ in range(3)] + [(70, "Øåæ øvre åsen", "rare")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify(table, train(table)).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_packing_takes_long_runs_of_blanks_and_fills_sequences_with_short_documents(spark):
    blanks = spark.createDataFrame([(0, " " * 1_500_000 + "end"), (1, "a" + "\n" * 1_500_000)], "doc_id long, text string")
    assert {r["doc_id"]: r["n"] == r["total"] for r in pack_documents(blanks, default_tokenizer()).groupBy("doc_id").agg(
        F.sum("length").alias("n"), F.max("doc_tokens").alias("total")).collect()} == {0: True, 1: True}
    short = spark.range(5000, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"))
    lengths = [r["n"] for r in pack_documents(short, default_tokenizer()).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert all(n == 1024 or n & (n - 1) == 0 for n in lengths) and lengths.count(1024) == 5000 * 3 // 1024
