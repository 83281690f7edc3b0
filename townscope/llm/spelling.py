"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form.

The vocabulary is indexed by position and letter: one bitset per (position, letter) holds the words that have that
letter there. A word is looked up by running through its letters once and keeping four bitsets: the words that agree
so far, and those with one letter replaced, missing or added. One machine instruction so compares many words.

Two words that differ by one letter share their first or their second half. The index is therefore built per half and
length, and a half that very many words share is cut into blocks, each compared with all words of that half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.frames import stored

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 1 << 13


def letter_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``word`` for every run of letters in the texts, repeats included; A-Z in lower case."""
    runs = documents.select(key, F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(RUN), F.lit(0))).alias("r"))
    return runs.select(key, F.when(F.col("r").rlike("[A-Z]"), F.translate("r", UPPER, LOWER)).otherwise(F.col("r")).alias("word"))


def vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for long and frequent words."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def shared_halves(word: Column) -> Column:
    """Keys that a word has in common with all words one letter away from it.

    A key names the length of the shorter word of a pair, the side and the half itself. A word can be the shorter or
    the longer one, so it has four keys.
    """
    keys = []
    for shorter in (F.length(word), F.length(word) - 1):
        half = F.floor(shorter / 2).cast("int")
        size = shorter.cast("string")
        keys += [F.concat(size, F.lit("<"), F.substring(word, F.lit(1), half)),
                 F.concat(size, F.lit(">"), F.substring(word, F.length(word) - half + 1, half))]
    return F.array(*keys)


class PositionIndex:
    """Words as bits of one number per position and letter; the first word is the lowest bit."""

    def __init__(self, words: list[str]):
        self.words = words
        letters: dict[tuple[int, str], bytearray] = {}
        lengths: dict[int, bytearray] = {}
        size = len(words) // 8 + 1
        for number, word in enumerate(words):
            byte, bit = number >> 3, 1 << (number & 7)
            for place in enumerate(word):
                letters.setdefault(place, bytearray(size))[byte] |= bit
            lengths.setdefault(len(word), bytearray(size))[byte] |= bit
        self.letters = {k: int.from_bytes(v, "little") for k, v in letters.items()}
        self.lengths = {k: int.from_bytes(v, "little") for k, v in lengths.items()}
        self.all = (1 << len(words)) - 1

    def near(self, word: str, shorter: int, skip_shared_start: bool) -> int:
        """The words that one replaced, missing or added letter turns ``word`` into, as bits.

        Only pairs whose shorter word has ``shorter`` letters count, and on demand none that share its first half.
        """
        same, replaced, missing, added = self.all, 0, 0, 0
        get, start = self.letters.get, 0
        for i, letter in enumerate(word):
            if i == shorter // 2:
                start = same
            here = get((i, letter), 0)
            onward = get((i + 1, letter), 0)
            before = get((i - 1, letter), 0)
            # ``missing``: the other word lacks a letter of this one; ``added``: it has one more.
            replaced, missing, added = replaced & here | same & ~here, missing & before | same, (added | same) & onward
            same &= here
        n, of = len(word), self.lengths.get
        found = missing & of(n - 1, 0) if n > shorter else replaced & of(n, 0) | (added | same) & of(n + 1, 0)
        return found & ~start if skip_shared_start else found


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each block: how many near words it has there and the most frequent of them.

    Rows are sorted by key and block; in a block the indexed words come first, the most frequent ones in front.
    """

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def results() -> Iterator[tuple[str, int, str, int]]:
        for (key, _), block in groupby(rows(), key=lambda r: (r[0], r[1])):
            indexed, other = [], None
            for row in block:
                if not row[2]:
                    other = row
                    break
                indexed.append(row)
            if len(indexed) < 2 and other is None:
                continue
            index = PositionIndex([r[3] for r in indexed])
            side = key.find(">")
            shorter = int(key[: side if side > 0 else key.find("<")])
            for row in [*indexed, other] if other else indexed:
                yield from match(index, indexed, row, shorter, side > 0)
            for row in block:
                yield from match(index, indexed, row, shorter, side > 0)

    def match(index: PositionIndex, indexed: list[tuple], row: tuple, shorter: int, second: bool) -> Iterator[tuple]:
        found = index.near(row[3], shorter, second)
        if found:
            best = indexed[(found & -found).bit_length() - 1]
            yield row[3], found.bit_count(), best[3], best[4]

    names = ["word", "near", "best", "best_n"]
    some = []
    for result in results():
        some.append(result)
        if len(some) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], names)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], names)


def nearest_forms(vocab: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word ``best`` with its count, for words that have any."""
    keyed = vocab.select(F.explode(shared_halves(F.col("word"))).alias("key"), "word", "n")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_WORDS).cast("int")
    placed = (keyed.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("word"), blocks).cast("int"))
              .select("key", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "own", "word", "n")
              .select("key", "block", (F.col("own") == F.col("block")).alias("indexed"), "word", "n"))
    found = (placed.repartition("key", "block")
             .sortWithinPartitions("key", "block", F.desc("indexed"), F.desc("n"), "word")
             .mapInArrow(near_words, "word string, near long, best string, best_n long"))
    first = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.less")).alias("best_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form``.

    Every step leads to a far more frequent word, so there are no circles. Each round doubles the steps taken.
    """
    reached = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(reached.join(onward, "root", "left")
                        .select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        if longer.where("further is not null").isEmpty():
            return longer.select("word", "root")
        reached = longer.select("word", "root")


def group_variants(vocab: DataFrame, times: int) -> DataFrame:
    """Every word of ``vocab`` (distinct ``word`` with count ``n``) with the form that it's a variant of.

    ``form`` is the most frequent word one letter away, the first in code-point order among equals, if it is at least
    ``times`` as frequent; otherwise null, as is its count ``form_n``. ``root`` is where following the forms ends, the
    word itself without a form. ``n_near`` counts all words one letter away. No words give an empty result.
    """
    vocab = stored(vocab.select("word", "n"), "vocabulary")
    found = vocab.join(nearest_forms(vocab), "word", "left")
    frequent = F.col("best_n") >= times * F.col("n")
    forms = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best")).alias("form"),
        F.when(frequent, F.col("best_n")).alias("form_n")), "spelling-forms")
    return forms.join(roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
