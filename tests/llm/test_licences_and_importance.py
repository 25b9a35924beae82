"""Licence scans and importance resampling against plain-Python versions, on made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from supplyspark.llm.importance import Resampling, resample, run_pattern
from supplyspark.llm.licences import PHRASES, scan_licences
from supplyspark.llm.wording import plain_text

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction")
TEXTS = [
    None, "", " \n\t", "cc by", "CC-BY and cc by; GENERAL public\nlicense!", "cc bye", "all rights all rights reserved all rights reserved",
    "Ünder CC—BY", "cc by", "general public licence", MIT, f"# {MIT.replace('any person', 'every other person')}",
    MIT.replace("free of charge", "for a fee"), "Licensed under CC BY-NC 4.0.", "x " * 200_000 + "all rights reserved",
    "by cc by cc", "one two three " * 30, "zwei drei one " * 25, "ok. " * 19, "ok. " * 20,
]


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "a clash") for i, t in enumerate(TEXTS)] + [(3, "cc by", "repeated"), (None, "all rights reserved", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_every_phrase_is_found_where_it_stands(documents):
    rows = scan_licences(documents).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "all rights reserved" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        own = words(text)
        found = [(i, p.label) for p in PHRASES for i in range(len(own)) if own[i:i + len(p.text.split())] == p.text.split()]
        starts = [i for i, _ in found]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(own), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({k for _, k in found})))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))


def test_notices_allow_for_edits_but_not_in_key_phrases(documents):
    labels = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licences(documents).collect()}
    assert labels[10] == ("mit", 1.0)
    assert labels[11][0] == "mit" and 0.6 <= labels[11][1] <= 1.0
    assert labels[12] == ("", 0.0)
    assert labels[13][0] == "cc-by,cc-by-nc"


def test_runs_of_words_overlap():
    text = plain_text(b"A b-c, dd!  e")
    assert [m[0] for m in run_pattern(3).finditer(text, overlapped=True)] == [b"a b c", b"b c dd", b"c dd e"]
    assert [m[0] for m in run_pattern(1).finditer(text, overlapped=True)] == [b"a", b"b", b"c", b"dd", b"e"]


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_scores_and_ranks(spark, documents, longest):
    settings = Resampling(longest=longest, percent=50)
    target = ["One two! three.", None, "reserved rights"]
    runs = lambda text: [" ".join(w[i:i + n]) for n in range(1, longest + 1) for w in [words(text)] for i in range(len(w) - n + 1)]
    buckets = lambda text: [zlib.crc32(r.encode()) % 10_000 for r in runs(text)]
    corpus = [(r["doc_id"], r["text"]) for r in documents.collect()]
    all_s, all_t = Counter(b for _, t in corpus for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    n_s, n_t = sum(all_s.values()), sum(all_t.values())
    gain = lambda b: math.floor(1000 * math.log((all_t[b] + 1) * (n_s + 10_000) / ((all_s[b] + 1) * (n_t + 10_000))))
    want = []
    for doc, text in corpus:
        own = buckets(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        noise = 0 if doc is None else math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([doc, len(own), weight, weight + noise, None])
    able = sorted((r for r, (_, t) in zip(want, corpus) if len(words(t)) >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[:len(able) // 2], 1):
        row[4] = place
    got = resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), settings).collect()
    assert sorted(map(repr, map(list, got))) == sorted(map(repr, want))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licences(none).count() == 0
    assert resample(none, none).count() == 0
