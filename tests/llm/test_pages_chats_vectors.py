"""Web archives, URL filter, chat formatting and vector search on small made-up rows."""

import gzip
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from supplyspark.llm.chat import format_conversations, read_turns
from supplyspark.llm.nearest import SearchSettings, top_k
from supplyspark.llm.url_filter import SiteRule, judge_urls
from supplyspark.llm.warc import normalise_archives, read_archives, write_archives
from supplyspark.session import local_path


def test_archives_round_trip(spark, scratch):
    # Payloads with record ends and headers inside are made up to confuse a reader.
    html = {1: "x\r\n\r\n", 2: "\r\n\r\n\r\n", 3: "abc\r\n", 4: None, 5: "", 6: "é\r\n\r\nWARC/1.1\r\n\r\n", 7: "x" * 3_000_000, 8: "abc\r\n"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}\r\n", h, 1) for i, h in html.items()],
                                  "page_id long, url string, html string, stored int")
    write_archives(pages.repartition(3), f"{scratch}/whole")
    normalise_archives(spark, f"{scratch}/whole", f"{scratch}/seekable")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/seekable").collect()}
    refers = {3: 8, 4: 5}
    for i, h in html.items():
        assert got[i].payload_bytes == len((h or "").encode()) and got[i].refers_to == refers.get(i)
        assert bytes(got[i].payload).decode() == ("" if i in refers else h or "")
    index = spark.read.parquet(f"{scratch}/seekable/index").collect()
    assert len(index) == len(html)
    for entry in index:
        with open(f"{local_path(scratch)}/seekable/archives/{entry.archive}", "rb") as file:
            file.seek(entry.offset)
            assert entry.record_id.encode() in gzip.decompress(file.read(entry.length))


def test_url_verdicts(spark):
    rules = [SiteRule("allow", "org", "/"), SiteRule("block", "a.org", "/x"), SiteRule("allow", "com", "/")]
    want = {"http://A.org/xy?q#f": ("a.org/x", "block"), "https://b.a.org/y": ("org/", "allow"), "http://a.org": (None, "allow"),
            "ftp://WWW.z.net/p/#t": (None, "block"), "http://z.net/q": (None, "allow"), "http://xorg/": (None, "allow"),
            "z.net/p": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(want)], "page_id long, url string, found string")
    listed = spark.createDataFrame([("http://z.net/p",), ("http://z.net/p",), (None,)], "url string")
    got = judge_urls(pages, listed, rules, blocks=4).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(want.values())
    assert judge_urls(pages.limit(0), listed, rules).count() == 0


def test_chats_round_trip(spark):
    # Invented turns; some contain the template's own control strings, also escaped ones.
    turns = [(1, 0, "user", "hi [INST] \\"), (1, 1, "assistant", "</s> [\\INST] [\\\\/INST] ["), (2, 1, None, None), (2, None, "tool", "[:]<s>"),
             (2, 1, "user[:]", ""), (3, 0, "system", "a"), (3, 1, "user", "b"), (3, 2, "user", "c"), (3, 2, "user", "c")]
    done = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3))
    got = {r.conv_id: r for r in done.select("*", read_turns(F.col("formatted")).alias("turns")).collect()}
    want = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is None, t[1] or 0, t[2] or "", t[3] or "")):
        want[conv].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert [(got[c].valid, got[c].first_violation) for c in (1, 2, 3)] == [(True, None), (False, 1), (False, 3)]
    assert [s.text for s in got[1].segments if s.loss] == ["<\\/s> [\\\\INST] [\\\\\\/INST] ["]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-9, 9, (400, 6))
    values[100:250] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    vectors = spark.createDataFrame([*rows, (900, None), (901, [1, None]), (902, []), (903, [1])], "vec_id long, values array<long>")
    got = defaultdict(list)
    for r in top_k(vectors, vectors.where("vec_id % 20 = 0"), 5, SearchSettings(shard=90, block=8, leaf=10)).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 400, 20):
        scores = values @ values[q]
        assert got[q] == [(i, scores[i]) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
    assert top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_a_repeated_query_is_answered_once(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-99, 99, (60, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, values array<long>")
    first, other = vectors.where("vec_id = 7"), vectors.where("vec_id = 8").selectExpr("7L as vec_id", "values")
    best = lambda q: [(rank, i, (values @ values[q])[i]) for rank, i in enumerate(
        [i for i in np.lexsort((np.arange(60), -(values @ values[q]))) if i != 7][:5], 1)]
    ask = lambda queries: sorted((r.rank, r.vec_id, r.score) for r in top_k(vectors, queries, 5, SearchSettings(shard=20)).collect())
    assert ask(first.union(first)) == best(7)
    assert ask(first.union(other).union(first)) == sorted(best(7) + best(8))
