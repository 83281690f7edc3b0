"""Near-duplicate documents by SimHash fingerprints, found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits have a common neighbour within r bits of each. So every distinct
fingerprint emits all variants within r bits of itself; fingerprints that meet on a variant are linked. No
fingerprint is compared with all others, and exact copies meet before any variant is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from townscope.llm.frames import stored, unused

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for null and for texts without a word.

    A-Z count as lower case and words end at ASCII white space. A text with fewer words is one shingle. A bit is
    set when more than half of the shingles' XXH64 values have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE], strict=True)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(ones * 2 > len(starts)).tolist())


def fingerprints(documents: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["k", "f"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("k"), F.col(text).cast("binary").alias("t"))
            .mapInArrow(run, f"k {kind}, f long").select(F.col("k").alias(key), F.col("f").alias("fingerprint")))


def ball_masks(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits, as signed longs."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def close_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``-``b`` that join all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has each ``fingerprint`` once and ``max_distance`` must be even: half of it is the radius. All
    that meet on a variant are within the distance of each other; they are ordered and each is linked with the next
    one, so a crowded variant yields a chain, not all its pairs.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = F.array(*[F.lit(m) for m in ball_masks(max_distance // 2)])
    variants = (distinct.select("fingerprint", F.explode(masks).alias("mask"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")))
    met = Window.partitionBy("variant").orderBy("fingerprint")
    links = variants.select(F.lag("fingerprint").over(met).alias("a"), F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return links.where(F.col("a").isNotNull() & near).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``-``b``; all nodes of a component share one root.

    Each round moves every node to the smallest node that a few steps towards smaller neighbours reach, redraws the
    links between the nodes reached and drops those that have closed. Links only get fewer, and the rounds end when
    none is left. Each round is written to shared storage, so a lost executor costs one round.
    """
    links = stored(links.where("a <> b"), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("x")).select("x.*")
        step = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "steps")
        for _ in range(2):
            onward = step.select(F.col("a").alias("to"), F.col("to").alias("further"))
            step = step.join(onward, "to").select("a", F.col("further").alias("to"))
        step = stored(step, "steps")
        roots = stored(roots.join(step, roots["root"] == step["a"], "left")
                       .select("node", F.coalesce("to", "root").alias("root")), "roots")
        links = (links.join(step, "a").select(F.col("to").alias("a"), "b")
                 .join(step.withColumnRenamed("a", "b").withColumnRenamed("to", "c"), "b")
                 .select("a", F.col("c").alias("b")).where("a <> b")
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = stored(links, "links")
    return roots


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id``, the smallest key reachable by links, for every row.

    Texts without words have fingerprint zero and are linked like any other. Repeated keys keep their rows. A null
    key takes part, but is a component's id only when all its keys are null. An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle_words, key, text), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = connected(close_pairs(distinct, max_distance))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"]).select("fingerprint", "root", "first")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"))
    linked = grouped.join(smallest, "root").select("fingerprint", "smallest")
    components = stored(distinct.join(linked, "fingerprint", "left")
                        .select("fingerprint", F.coalesce("smallest", "first").alias("component_id")), "components")
    return prints.join(components, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of every component the one with the smallest key stays.

    Rows that repeat a key count as one document, of which one row stays. Rows without a key stay, but for repeats
    of their text.
    """
    copies = near_duplicates(documents, shingle_words, max_distance, key, text).where(F.col(key) != F.col("component_id"))
    repeats = Window.partitionBy(key, F.when(F.col(key).isNull(), F.xxhash64(text))).orderBy(F.xxhash64(text))
    repeat = unused(documents, "repeat")
    return (documents.join(copies.select(key), key, "left_anti").withColumn(repeat, F.row_number().over(repeats))
            .where(F.col(repeat) == 1).select(documents.columns))
