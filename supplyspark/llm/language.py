"""Language identification with language-bitmask n-gram filters.

The filter is a Bloom filter whose every slot holds one bit per language, in as many
words as there are languages for.  A
lookup takes an n-gram's slots, joins their masks with AND and so returns all
languages that contain the n-gram at once.  Over a text, each language's hits
are counted, corrected for the hits that its filling would give by chance, and
the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyspark.llm.text import sample_groups

UNKNOWN = "und"
WORD_BITS = 63  # languages in one word of a slot's mask, which is a signed long in tables


@dataclass(frozen=True)
class FilterSettings:
    """sample: about how many labelled documents are learned from at most; rare languages are learned whole.
    slots: size of the filter, 8 bytes each for every 63 languages; hashes: slots per n-gram.
    share: an n-gram belongs to a language if its rate there is at least this share of its highest rate in any.
    least: how often a language must show an n-gram, once it has shown `settled` n-grams; before, once is enough."""

    sample: int = 20_000
    slots: int = 1 << 18
    hashes: int = 3
    share: float = 0.5
    least: int = 3
    settled: int = 100_000


@dataclass(frozen=True)
class LanguageFilter:
    """masks: a row per slot; language i of `languages` has bit i % 63 of word i // 63."""

    languages: tuple[str, ...]
    masks: np.ndarray
    hashes: int

    def shares(self, found: np.ndarray) -> np.ndarray:
        """Share of the rows of `found`, masks like those of the filter, that have each language's bit."""
        return np.array([((found[:, i // WORD_BITS] >> (i % WORD_BITS)) & 1).mean() for i in range(len(self.languages))])

    def chance(self) -> np.ndarray:
        """Share of unknown n-grams that each language seems to contain."""
        return self.shares(self.masks) ** self.hashes


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def letter_grams(text: str) -> np.ndarray:
    """Hashes of all runs of three letters of a text in lower case, with word ends as a fourth kind; none without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    letters = _letters()[codes]
    if not letters.any():
        return np.empty(0, dtype=np.uint64)
    codes = np.where(letters, codes, 32)
    codes = np.concatenate([[32], codes[letters | np.concatenate([[False], letters[:-1]])], [32]]).astype(np.uint64)
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    return grams[codes[1:-1] != 32]


def _slots(grams: np.ndarray, number: int, slots: int) -> np.ndarray:
    """The slot of each n-gram under one of the hash functions (multiply and shift)."""
    odd = np.uint64((0x9E3779B97F4A7C15 * (2 * number + 1)) & (2**64 - 1))
    mixed = (grams ^ (grams >> np.uint64(29))) * odd
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(slots)).astype(np.int64)


def train(labelled: DataFrame, settings: FilterSettings = FilterSettings()) -> LanguageFilter:
    """Learn the filter from `labelled` (text, lang); rows with a NULL in either are left out.

    Counting is distributed; what reaches the driver is one row per language and one per filled word of the filter.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    known = sample_groups(known, "lang", sizes, settings.sample)
    counts = (known.mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals))
    masks = np.zeros((settings.slots, len(languages) // WORD_BITS + 1), dtype=np.int64)
    if languages:
        own = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in zip(languages, values, strict=True) for x in pair]), F.col("lang"))
        least = own([settings.least if totals[k] >= settings.settled else 1 for k in languages])
        rated = counts.where(F.col("n") >= least).select(
            "gram", own(list(range(len(languages)))).alias("number"), (F.col("n") * own([1.0 / totals[k] for k in languages])).alias("rate"))
        highest = rated.groupBy("gram").agg(F.max("rate").alias("highest"))
        typical = rated.join(highest, "gram").where(F.col("rate") >= settings.share * F.col("highest"))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grams = batch.column(0).to_numpy().astype(np.uint64)
                slots = np.concatenate([_slots(grams, i, settings.slots) for i in range(settings.hashes)])
                numbers = np.tile(batch.column(1).to_numpy().astype(np.int64), settings.hashes)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(numbers // WORD_BITS), pa.array(np.int64(1) << numbers % WORD_BITS)],
                                                 ["slot", "word", "bit"])

        filled = (typical.select("gram", "number").mapInArrow(place, "slot long, word long, bit long")
                  .groupBy("slot", "word").agg(F.bit_or("bit").alias("mask")).toPandas().astype(np.int64))
        masks[filled["slot"].to_numpy(), filled["word"].to_numpy()] = filled["mask"].to_numpy()
    return LanguageFilter(languages, masks, settings.hashes)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's texts hold each n-gram, summed per batch."""
    for batch in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            by_language.setdefault(lang, []).append(letter_grams(text))
        for lang, found in by_language.items():
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                ["lang", "gram", "n"])


def identify(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """All columns of `documents` with lang_pred and score (0 to 1), from the whole `text` alone.

    NULL texts and texts without a letter are `und` with score 0.  If no n-gram
    of a text is known, or nothing was learned, the first language, or `und`, has score 0.
    Columns of the input that are called lang_pred or score are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rest = [c for c in documents.columns if c not in ("lang_pred", "score")]
    schema = StructType([documents.schema[c] for c in rest if c != "text"]).add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        chance = own.chance()
        for batch in batches:
            answers = [_decide(text, own, chance) for text in batch.column("text").to_pylist()]
            columns = [batch.column(c) for c in rest if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())],
                schema.names)

    return documents.select(*rest).mapInArrow(predict, schema)


def _decide(text: str | None, model: LanguageFilter, chance: np.ndarray) -> tuple[str, float]:
    grams = letter_grams(text or "")
    if not len(grams) or not model.languages:
        return UNKNOWN, 0.0
    found = model.masks[_slots(grams, 0, len(model.masks))]
    for i in range(1, model.hashes):
        found &= model.masks[_slots(grams, i, len(model.masks))]
    true = np.clip((model.shares(found) - chance) / (1 - chance + 1e-12), 0.0, 1.0)
    best = int(np.argmax(true))
    return model.languages[best], float(true[best] / true.sum()) if true[best] else 0.0
