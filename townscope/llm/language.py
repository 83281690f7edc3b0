"""Language identification with one Bloom filter for all languages.

The filter is a row of slots, each a bitmask with one bit per language. An n-gram sets its languages' bits in
several slots; and-ing those slots gives every language that contains it, in one lookup however many languages
there are. A text's language is the one whose bit is set for most of the text's n-grams, after taking off the hits
that the filter's false positives explain.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.frames import row_hash, unused

GRAM = 4
PROBES = 3
SLOT_BITS = 20
MASK_BITS = 63
PIECE = 1 << 20
# A learning task passes its counts on once it holds this many n-grams, so long texts don't fill its memory.
HELD_GRAMS = 1 << 23
UNDETERMINED = "und"

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of a text, a bounded piece at a time.

    Letters count in lower case, everything else as a space. Only n-grams whose second character is a letter count,
    so runs of spaces and marks say nothing. A text without letters gives none.
    """
    text = f" {text.lower()} "
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE + GRAM - 1]
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _letters()[points]
        if len(points) < GRAM:
            points = np.pad(points, (0, GRAM - len(points)))
            letter = np.pad(letter, (0, GRAM - len(letter)))
        points = np.where(letter, points, 32).astype(np.uint64)
        count = len(points) - GRAM + 1
        hashes = points[:count].copy()
        for i in range(1, GRAM):
            hashes = hashes * _MIX[0] + points[i : i + count]
        hashes = hashes[letter[1 : count + 1]]
        yield hashes ^ (hashes >> np.uint64(29))


def slots_of(hashes: np.ndarray) -> list[np.ndarray]:
    """The filter slots of each hash, one array per probe."""
    return [(hashes * mix) >> np.uint64(64 - SLOT_BITS) for mix in _MIX[:PROBES]]


@dataclass(frozen=True)
class LanguageFilter:
    """``planes`` holds the slots' bitmasks, one plane for each 63 languages; ``languages`` is ordered by share."""

    languages: tuple[str, ...]
    planes: tuple[np.ndarray, ...]
    false_positives: np.ndarray

    def shares(self, text: str) -> np.ndarray | None:
        """Per language, the corrected share of the text's n-grams that it contains; None without n-grams."""
        hits, total = np.zeros(len(self.languages)), 0
        for hashes in gram_hashes(text):
            total += len(hashes)
            slots = slots_of(hashes)
            for p, plane in enumerate(self.planes):
                masks = plane[slots[0]]
                for slot in slots[1:]:
                    masks &= plane[slot]
                first = p * MASK_BITS
                for bit in range(min(MASK_BITS, len(self.languages) - first)):
                    hits[first + bit] += np.count_nonzero(masks & (1 << bit))
        if not total:
            return None
        return np.clip((hits / total - self.false_positives) / (1.0 - self.false_positives), 0.0, 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share. Ties go to the language with more learned texts.

        ``und`` and 0 for null, for texts without a letter and when no language was learned.
        """
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        shares = self.shares(text)
        if shares is None:
            return self.languages[0], 0.0
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn_filter(documents: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text",
                 language: str = "lang", texts_per_language: int = 2000, least_count: int = 3) -> LanguageFilter:
    """Learn the n-grams of every language from the documents for which ``may_learn`` is true.

    From each language about ``texts_per_language`` texts are read, drawn by a hash of the key; that bounds the work
    whatever the corpus holds. An n-gram belongs to a language when it occurs there ``least_count`` times or more.
    Documents with null text or language teach nothing.
    """
    usable = may_learn & F.col(text).isNotNull() & F.col(language).isNotNull()
    counts = documents.where(usable).groupBy(F.col(language).alias("l")).count().orderBy(F.desc("count"), "l").collect()
    languages = tuple(row["l"] for row in counts)
    if not languages:
        return LanguageFilter((), (), np.zeros(0))
    rates = F.create_map(*[F.lit(x) for row in counts for x in (row["l"], texts_per_language / row["count"])])
    sample = (documents.where(usable & (row_hash(F.col(key)) < rates[F.col(language)]))
              .select(F.col(language).alias("l"), F.col(text).alias("t")))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[np.ndarray]] = {}
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for name, parts in found.items():
                values, times = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(values)), pa.array(values.view(np.int64)), pa.array(times)], ["l", "g", "n"])
            found.clear()

        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for hashes in gram_hashes(body.as_py()):
                    found.setdefault(name, []).append(hashes)
                    held += len(hashes)
                    if held >= HELD_GRAMS:
                        yield from counted()
                        held = 0
        yield from counted()

    position = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    known = (sample.mapInArrow(grams, "l string, g long, n long").groupBy("l", "g").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least_count).select(position[F.col("l")].alias("i"), "g"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            index = batch.column(0).to_numpy()
            hashes = batch.column(1).to_numpy().view(np.uint64)
            for i in np.unique(index):
                plane = planes.setdefault(int(i) // MASK_BITS, np.zeros(1 << SLOT_BITS, dtype=np.int64))
                for slot in slots_of(hashes[index == i]):
                    plane[slot] |= 1 << (int(i) % MASK_BITS)
        for number, plane in planes.items():
            used = np.flatnonzero(plane)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), number)), pa.array(used), pa.array(plane[used])], ["p", "s", "m"])

    merged = known.mapInArrow(slots, "p long, s long, m long").groupBy("p", "s").agg(F.bit_or("m").alias("m"))
    planes = [np.zeros(1 << SLOT_BITS, dtype=np.int64) for _ in range(-(-len(languages) // MASK_BITS))]
    table = merged.toArrow()
    for number in range(len(planes)):
        own = table.filter(pa.compute.equal(table["p"], number))
        planes[number][own["s"].to_numpy()] = own["m"].to_numpy()
    filled = [np.count_nonzero(planes[i // MASK_BITS] & (1 << (i % MASK_BITS))) / (1 << SLOT_BITS)
              for i in range(len(languages))]
    return LanguageFilter(languages, tuple(planes), np.minimum(np.array(filled) ** PROBES, 0.99))


def identify(documents: DataFrame, model: LanguageFilter, text: str = "text",
             predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """``documents`` with the predicted language and its share of n-grams, from whole texts.

    The filter, one plane of 8 MB for each 63 languages, goes to the executors once as a broadcast.
    Columns of the same names are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language string, share double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["language", "share"])

    found = unused(documents, "found")
    return (documents.withColumn(found, predict(F.col(text)))
            .withColumns({predicted: F.col(f"{found}.language"), score: F.col(f"{found}.share")}).drop(found))


def keep_identified(documents: DataFrame, model: LanguageFilter, least_share: float = 0.3,
                    text: str = "text") -> DataFrame:
    """The documents written in one of the learned languages, with their own columns.

    Rejected are texts that are null, have no letter, or share fewer than ``least_share`` of their n-grams with the
    best language.
    """
    language, share = unused(documents, "language"), unused(documents, "share")
    checked = identify(documents, model, text, language, share)
    return checked.where((F.col(language) != UNDETERMINED) & (F.col(share) >= least_share)).select(documents.columns)
