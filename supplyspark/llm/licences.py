"""Licence scans with a positional index of rare words.

The index holds, for the rarest words of every template, their positions
there.  A file's licence words are looked up from the rarest on, and the template's
positions are subtracted from the file's: where many of them agree on one
start, the template stands.  How rare a word is comes from all files.  A template
also names key phrases, which must stand in the same place word for word.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.wording import plain_words


@dataclass(frozen=True)
class Template:
    """A licence's wording. `phrases` must stand word for word; without any, the whole text must."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()


PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Opening or notice sentences of common licences.
NOTICES = (
    Template("apache", "licensed under the apache license version", ("apache license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
                    "that the following conditions are met", ("source and binary forms",)),
    Template("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published "
                    "by the free software foundation", ("general public license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                    "documentation files", ("permission is hereby granted", "free of charge")),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
)


@dataclass(frozen=True)
class Matching:
    """rare: words of a template in the index; share: how many of them must agree on a start;
    drift: words that may be added or missing in between."""

    rare: int = 8
    share: float = 0.6
    drift: int = 4


class Index:
    """Positions of each template's rarest words, by word."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[bytes, float], matching: Matching):
        self.templates, self.matching = templates, matching
        self.phrases = [[plain_words(p.encode()) for p in t.phrases or (t.text,)] for t in templates]
        self.sizes = [len(plain_words(t.text.encode())) for t in templates]
        self.rare = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(templates):
            words = plain_words(template.text.encode())
            rarest = sorted(range(len(words)), key=lambda i: (-rarity.get(words[i], 0.0), i))[:matching.rare if template.phrases else len(words)]
            self.rare.append(len(rarest))
            for i in rarest:
                self.postings[words[i]].append((number, i))
        self.rarest_first = sorted(self.postings.items(), key=lambda p: (-rarity.get(p[0], 0.0), p[0]))
        self.words = set(self.postings) | {w for phrases in self.phrases for p in phrases for w in p}

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, position of its first word, share of its rare words in place) for every place in a file."""
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.words:
                places[word].append(at)
        if not places:
            return []
        starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        missing = [0] * len(self.templates)
        for word, postings in self.rarest_first:
            for number, i in postings:
                if missing[number] > (1 - self._share(number)) * self.rare[number] + 1e-9:
                    continue  # too many of its rarer words are not in the file
                if word in places:
                    starts[number].extend((at - i, i) for at in places[word])
                else:
                    missing[number] += 1
        return [found for number, own in starts.items() for found in self._agreeing(number, sorted(own), places)]

    def _share(self, number: int) -> float:
        return self.matching.share if self.templates[number].phrases else 1.0

    def _agreeing(self, number: int, starts: list[tuple[int, int]], places: dict[bytes, list[int]]) -> Iterator[tuple[int, int, float]]:
        """Places where enough different rare words agree on the start; each word's place counts once."""
        exact = not self.templates[number].phrases
        drift = 0 if exact else self.matching.drift
        first = 0
        while first < len(starts):
            last = first
            while last < len(starts) and starts[last][0] <= starts[first][0] + drift:
                last += 1
            share = len({i for _, i in starts[first:last]}) / self.rare[number]
            begin = starts[first][0]
            if share >= self._share(number) and all(
                    self._stands(p, begin, begin + self.sizes[number] + 2 * drift, places) for p in self.phrases[number]):
                yield number, max(begin, 0), share
                first = last
            else:
                first += 1

    @staticmethod
    def _stands(phrase: list[bytes], begin: int, end: int, places: dict[bytes, list[int]]) -> bool:
        """Whether the phrase stands between two positions."""
        here = lambda word, at: (k := bisect_left(places.get(word, ()), at)) < len(places.get(word, ())) and places[word][k] == at
        firsts = places.get(phrase[0], [])
        return any(all(here(w, at + i) for i, w in enumerate(phrase))
                   for at in firsts[bisect_left(firsts, begin):bisect_left(firsts, end - len(phrase) + 1)])


def word_rarity(documents: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of each of the given words over all of `documents` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(int)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total[b""] += 1
                for word in words.intersection(plain_words(text)):
                    total[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    rows = documents.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {bytes(r["word"]): r["n"] for r in rows}
    return {w: math.log((found.get(b"", 0) + 1) / (found.get(w, 0) + 1)) for w in words}


def scan_licences(documents: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES,
                  matching: Matching = Matching()) -> DataFrame:
    """Licence labels of every row of `documents` (doc_id, text), from its whole text.

    Returns doc_id, n_words, n_base (places where one of `phrases` stands word for
    word), first_word and last_word (positions where the first and the last of
    them begin, from 0; NULL if there is none), base_labels (theirs), labels (those of
    the `notices` found, too), both sorted and joined by commas, and score: the largest share of a
    template's rare words found in place, 1 for a whole phrase and 0 for nothing.

    NULL and empty texts have no words.  Repeated rows are scanned again, a NULL
    doc_id stays NULL, other columns are ignored.  What the driver and each task
    hold of the index is as large as the templates, whatever the number of documents.
    """
    templates = (*phrases, *notices)
    rarity = word_rarity(documents, {w for t in templates for w in plain_words(t.text.encode())})
    index = Index(templates, rarity, matching)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = plain_words(text)
                found = index.find(words)
                base = [(templates[n].label, at) for n, at, _ in found if n < len(phrases)]
                starts = [at for _, at in base]
                rows.append((doc, len(words), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted({label for label, _ in base})),
                             ",".join(sorted({templates[n].label for n, _, _ in found})), max((s for _, _, s in found), default=0.0)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), KINDS, strict=True)], NAMES)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


NAMES = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
KINDS = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64()]
