"""Token-id shards as wavelet matrices: one compressed file that can be read, searched and counted in place.

A shard holds the ids of whole documents. They are renumbered densely and stored as bit-planes, most significant bit
first; below each plane the ids with a 0 bit come before those with a 1 bit, in their old order. Counting the ones up
to a position (rank) and finding the n-th of them (select) then give any id, the number of times that an id occurs up
to a position, and the places where it occurs.

Layout, numbers little-endian: the mark ``TSWM``, then nine unsigned 64-bit numbers (partition, sequence number in
it, documents, ids, alphabet size, and the bytes of the four sections), then the sections, each one zstd frame:
documents (keys as int64, key present as uint8, lengths as int64), alphabet (uint32), ones before each stretch of a
plane (int64), and the planes (packed bits, each filled up to whole bytes). One line feed follows.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from townscope.llm.frames import stored

MARK = b"TSWM"
HEAD = struct.Struct("<4s9Q")
STRETCH = 4096
SHARD_IDS = 1 << 20
GROUP_BYTES = 1 << 22
CACHED_BYTES = 1 << 25
BYTES_A_WORD = 160


class WaveletMatrix:
    """A sequence of small numbers as bit-planes with rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.size, self.planes, self.ranks = size, planes, ranks
        self.zeros = [size - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, symbols: np.ndarray, alphabet: int) -> WaveletMatrix:
        planes, ranks = [], []
        for level in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = symbols & symbols.dtype.type(1 << level) != 0
            planes.append(np.packbits(bits))
            ranks.append(cls.stretches(planes[-1]))
            symbols = np.concatenate((symbols.take(np.flatnonzero(~bits)), symbols.take(np.flatnonzero(bits))))
        return cls(len(symbols), planes, ranks)

    @staticmethod
    def stretches(plane: np.ndarray) -> np.ndarray:
        """Ones before each stretch of the plane, and in all of it."""
        step = STRETCH // 8
        ones = np.bitwise_count(plane)
        return np.concatenate(([0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), step), dtype=np.int64)
                                              if len(ones) else np.zeros(0, np.int64))))

    def _rank(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        stretch = position // STRETCH
        first = stretch * STRETCH // 8
        bits = np.unpackbits(self.planes[level][first : position // 8 + 1], count=position - first * 8)
        return int(self.ranks[level][stretch]) + int(np.count_nonzero(bits))

    def _select(self, level: int, bit: int, number: int) -> int:
        """Position of the ``number``-th (from 0) one or zero of a plane."""
        before = self.ranks[level] if bit else np.minimum(
            np.arange(len(self.ranks[level])) * STRETCH, self.size) - self.ranks[level]
        stretch = int(np.searchsorted(before, number, side="right")) - 1
        first = stretch * STRETCH
        bits = np.unpackbits(self.planes[level][first // 8 : (first + STRETCH) // 8], count=min(STRETCH, self.size - first))
        return first + int(np.flatnonzero(bits == bit)[number - int(before[stretch])])

    def access(self, position: int) -> int:
        """The symbol at a position."""
        symbol = 0
        for level, plane in enumerate(self.planes):
            bit = plane[position // 8] >> (7 - position % 8) & 1
            ones = self._rank(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            symbol = symbol << 1 | int(bit)
        return symbol

    def _follow(self, symbol: int, position: int) -> tuple[int, int]:
        """Where the symbol's run begins below the last plane, and where it ends for the ids before ``position``."""
        start, end = 0, position
        for level in range(len(self.planes)):
            ones = self._rank(level, start), self._rank(level, end)
            if symbol >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, symbol: int, position: int | None = None) -> int:
        """Times that a symbol occurs before ``position``, or in all."""
        start, end = self._follow(symbol, self.size if position is None else position)
        return end - start

    def find(self, symbol: int, number: int) -> int:
        """Position of a symbol's ``number``-th occurrence, from 0."""
        position = self._follow(symbol, 0)[0] + number
        for level in reversed(range(len(self.planes))):
            bit = symbol >> (len(self.planes) - 1 - level) & 1
            position = self._select(level, bit, position - self.zeros[level] if bit else position)
        return position

    def symbols(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.size).view(bool)
            values[self.zeros[level] :] |= values.dtype.type(1 << (len(self.planes) - 1 - level))
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[: self.zeros[level]]
            above[np.flatnonzero(bits)] = values[self.zeros[level] :]
            values = above
        return values


class TokenShard:
    """A shard file, opened from its bytes."""

    def __init__(self, content: bytes):
        mark, self.partition, self.sequence, documents, size, letters, *lengths = HEAD.unpack_from(content)
        if mark != MARK:
            raise ValueError("not a token shard")
        at, parts = HEAD.size, []
        for length in lengths:
            parts.append(zstandard.ZstdDecompressor().decompress(content[at : at + length]))
            at += length
        self.keys = np.frombuffer(parts[0], "<i8", documents)
        self.has_key = np.frombuffer(parts[0], np.uint8, documents, documents * 8).astype(bool)
        self.lengths = np.frombuffer(parts[0], "<i8", documents, documents * 9)
        self.alphabet = np.frombuffer(parts[1], "<u4", letters)
        levels = max(1, int(letters - 1).bit_length())
        planes = np.frombuffer(parts[3], np.uint8).reshape(levels, -1)
        self.matrix = WaveletMatrix(size, list(planes), list(np.frombuffer(parts[2], "<i8").reshape(levels, -1)))

    def _symbol(self, token: int) -> int | None:
        place = int(np.searchsorted(self.alphabet, token))
        return place if place < len(self.alphabet) and self.alphabet[place] == token else None

    def token(self, position: int) -> int:
        return int(self.alphabet[self.matrix.access(position)])

    def count(self, token: int, position: int | None = None) -> int:
        symbol = self._symbol(token)
        return 0 if symbol is None else self.matrix.count(symbol, position)

    def find(self, token: int, number: int) -> int:
        """Position of the token's ``number``-th occurrence, from 0; IndexError if it has fewer."""
        if not 0 <= number < self.count(token):
            raise IndexError(number)
        return self.matrix.find(self._symbol(token), number)

    def tokens(self) -> np.ndarray:
        return self.alphabet[self.matrix.symbols()]


def pack_shard(partition: int, sequence: int, keys: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard file of documents: their keys, their numbers of ids and the ids of all in a row."""
    present = np.zeros(int(ids.max(initial=0)) + 1, dtype=bool)
    present[ids] = True
    alphabet = np.flatnonzero(present)
    dense = (np.cumsum(present) - 1).astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
    matrix = WaveletMatrix.build(dense[ids], len(alphabet))
    sections = [
        np.array([k or 0 for k in keys], "<i8").tobytes() + np.array([k is not None for k in keys], np.uint8).tobytes()
        + lengths.astype("<i8").tobytes(),
        alphabet.astype("<u4").tobytes(),
        np.concatenate(matrix.ranks).astype("<i8").tobytes(),
        b"".join(p.tobytes() for p in matrix.planes),
    ]
    packed = [zstandard.ZstdCompressor(level=1).compress(s) for s in sections]
    head = HEAD.pack(MARK, partition, sequence, len(keys), len(ids), len(alphabet), *map(len, packed))
    return head + b"".join(packed)


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that drops white space, each distinct word only once.

    Words end at ASCII white space, where the tokenizer itself splits. A word of plain lower-case letters, with or
    without marks behind it, goes straight to the tokenizer's model, because the other steps would only part the
    letters from the marks; every other word takes all steps. The cache is emptied once it takes about ``CACHED_BYTES``.
    """

    PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.tokenizer.model
        self.letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(ord("ß"), ord("ÿ") + 1)}
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {"": 0}
        self.marks: dict[str, list[int]] = {"": []}
        self.ids, self.starts, self.lengths = array("I"), array("q", [0]), array("q", [0])
        self.cached = 0

    def _word(self, word: str) -> list[int]:
        plain = self.PLAIN.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, marks = plain.groups()
        if not letters.isascii():
            letters = letters.translate(self.letters)
        ids = [t.id for t in self.model.tokenize(letters)]
        if marks not in self.marks:
            self.marks[marks] = [t.id for t in self.model.tokenize(marks)]
        return ids + self.marks[marks]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of texts in a row, each with the end id, and the number of each text's ids.

        Null counts as empty. Arrow finds the distinct words, so each is looked up once for all texts.
        """
        texts = texts.fill_null("")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        if self.cached > CACHED_BYTES:
            self.clear()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = np.fromiter(map(self.place.get, distinct, repeat(-1)), dtype=np.int64, count=len(distinct))
        for i in np.flatnonzero(place < 0).tolist():
            found = self._word(distinct[i])
            place[i] = self.place[distinct[i]] = len(self.starts)
            self.starts.append(len(self.ids))
            self.lengths.append(len(found))
            self.ids.extend(found)
            self.cached += BYTES_A_WORD + len(distinct[i])
        at = words.indices.to_numpy()
        lengths = np.frombuffer(self.lengths, dtype=np.int64)[place][at]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat(np.frombuffer(self.starts, dtype=np.int64)[place][at] - ends[:-1], lengths)
        places += np.arange(len(places))
        ids = np.frombuffer(self.ids, dtype=np.uint32)[places] if len(places) else np.zeros(0, np.uint32)
        last = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.insert(ids, last[1:], self.end_id), np.diff(last) + 1


@cache
def _tokenizer(definition: str, end_id: int) -> WordTokenizer:
    return WordTokenizer(definition, end_id)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in groups of about ``GROUP_BYTES`` of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES)))
            yield batch.slice(start, end - start)
            start = end


def _one(shard: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([shard])], ["shard"])


def write_token_shards(documents: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id",
                       text: str = "text") -> None:
    """Write the token ids of all whole texts as shards under ``path``, in ascending order of the key.

    ``definition`` is the content of a tokenizer file whose pre-tokenizer drops white space. ``end_id`` ends every
    document; a null or empty text has only that. Documents without a key come first, repeated keys stay side by
    side. A shard closes once it has ``SHARD_IDS`` ids, so only a very long document makes a much longer one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(shared.value, end_id)
        partition, sequence = TaskContext.get().partitionId(), 0
        keys, lengths, ids = [], [], []
        for group in _groups(batches):
            found, counts = encoder.encode(group.column(1))
            keys += group.column(0).to_pylist()
            lengths.append(counts)
            ids.append(found)
            pa.default_memory_pool().release_unused()
            if sum(map(len, ids)) >= SHARD_IDS:
                yield _one(pack_shard(partition, sequence, keys, np.concatenate(lengths), np.concatenate(ids)))
                keys, lengths, ids, sequence = [], [], [], sequence + 1
        # The worker process outlives the task.
        encoder.clear()
        if keys:
            yield _one(pack_shard(partition, sequence, keys, np.concatenate(lengths), np.concatenate(ids)))

    ordered = (documents.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
               .repartitionByRange(F.col("k")).sortWithinPartitions("k", "t"))
    (ordered.mapInArrow(run, "shard binary").select(F.col("shard").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(path))


def read_token_shards(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document of the shards under ``path``: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, in the order in which they were written; the checksum is
    that of the document's ids as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = TokenShard(content.as_py())
                ids = memoryview(shard.tokens().astype("<u4")).cast("B")
                ends = np.cumsum(shard.lengths)
                starts = ends - shard.lengths
                sums = [zlib.crc32(ids[a * 4 : b * 4]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard.partition, np.int64)), pa.array(np.full(n, shard.sequence, np.int64)),
                     pa.array(shard.keys, mask=~shard.has_key), pa.array(starts), pa.array(shard.lengths),
                     pa.array(sums, pa.int64())], ["p", "s", "k", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    rows = stored(files.mapInArrow(run, "p long, s long, k long, start long, n_tokens long, ids_crc32 long"), "token-rows")
    shards = rows.groupBy("p", "s").agg(F.sum("n_tokens").alias("n"))
    partitions = shards.groupBy("p").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("p").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    first = partitions.select("p", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    offsets = stored(shards.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0))).join(first, "p")
                     .select("p", "s", (F.col("first") + F.col("before")).alias("offset")), "shard-offsets")
    return rows.join(offsets, ["p", "s"]).select(
        F.col("k").alias(key), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
