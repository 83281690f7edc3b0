"""Pack tokenised documents into as few training sequences as possible.

Every task tokenises its documents, fills sequences by best fit and then improves them by local search: pieces move
between sequences that aren't full, one for one, two for one or one for nothing, as long as the sum of the squared
fills grows. That empties the least filled sequences. What a task leaves badly filled is packed once more, together
with what the other tasks left, so only this small rest is shuffled.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.llm.frames import stored

POOL_TOKENS = 1 << 22
BADLY_FILLED = 15 / 16
CACHED_CHUNKS = 1 << 19
LONGEST_CACHED = 64
SECOND_ROUND = 1 << 62

PIECE = pa.struct([("key", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("offset", pa.int64())])
SEQUENCES = ("sequence_id long, tokens int, ids binary, "
             "pieces array<struct<key: long, piece: int, start: long, length: long, offset: long>>")


class ChunkTokenizer(dict):
    """Token ids of chunks of text, each distinct chunk encoded once while it is remembered.

    Chunks end where the byte-level pre-tokenizer parts every text: before white space, after a word's letters and
    after a line feed before them. So the ids of the chunks in a row are those of the text. Latin words go straight to
    the tokenizer's model, other chunks take all its steps. The memory is emptied when it holds ``CACHED_CHUNKS``.
    """

    LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
    WORD = re.compile(f" ?{LETTERS}+")
    CHUNK = re.compile(rf"\n(?={LETTERS})| ?{LETTERS}+(?!\w)|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in [ord(" "), *range(ord("À"), ord("ÿ") + 1)]}

    def __missing__(self, chunk: str) -> bytes:
        if self.WORD.fullmatch(chunk):
            letters = chunk.replace(" ", self.as_bytes[32]) if chunk.isascii() else chunk.translate(self.as_bytes)
            ids = array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()
        else:
            ids = array("i", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(chunk) <= LONGEST_CACHED:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > CACHED_CHUNKS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.CHUNK.findall(text))), dtype=np.int32)


@cache
def worker_tokenizer(definition: str) -> ChunkTokenizer:
    """One tokenizer for all tasks of a worker process, so later tasks find the common chunks remembered."""
    return ChunkTokenizer(definition)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers per bin: each item, the longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        fitting = rooms >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        room -= sizes[item]
        if not by_room[room]:
            rooms |= 1 << room
        by_room[room].append(place)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty bins by local search.

    The least filled bin gives one or two items to another bin and takes at most one shorter item back, whichever
    exchange brings the other bin furthest; each raises the sum of squared fills. It ends when no exchange does, or
    when the free room of all bins together is less than one bin, so that no bin can be saved.
    """
    sizes = lengths.tolist()
    room = capacity - np.array([sum(map(sizes.__getitem__, b)) for b in bins], dtype=np.int64)
    spare = int(room.sum())
    if spare < capacity:
        return bins
    open_bins = np.flatnonzero(room).tolist()
    # What each open bin could give back: one of its items, or nothing (-1).
    back = np.array([i for b in open_bins for i in [-1, *bins[b]]], dtype=np.int64)
    owner = np.repeat(open_bins, [len(bins[b]) + 1 for b in open_bins])
    size = np.where(back < 0, 0, lengths[back])
    changed = True
    while changed and spare >= capacity:
        changed = False
        for giver in sorted(open_bins, key=lambda b: -room[b]):
            if spare < capacity:
                break
            while bins[giver]:
                by_size: dict[int, list[int]] = {}
                for i in bins[giver]:
                    by_size.setdefault(sizes[i], []).append(i)
                offers = {s: items[:1] for s, items in by_size.items()}
                for s, t in combinations_with_replacement(by_size, 2):
                    if s != t or len(by_size[s]) > 1:
                        offers.setdefault(s + t, [by_size[s][0], by_size[t][-1]])
                sums = np.array(sorted(offers), dtype=np.int64)
                most = np.searchsorted(sums, size + room[owner], side="right") - 1
                gain = np.where(most >= 0, sums[most], 0) - size
                gain[(owner == giver) | (gain + room[giver] <= room[owner])] = 0
                best = int(np.argmax(gain))
                if gain[best] <= 0:
                    break
                taker, returned, given = int(owner[best]), int(back[best]), offers[int(sums[most[best]])]
                bins[giver] = [i for i in bins[giver] if i not in given] + ([returned] if returned >= 0 else [])
                bins[taker] = [i for i in bins[taker] if i != returned] + given
                room[taker] -= gain[best]
                room[giver] += gain[best]
                kept = (owner != giver) & (owner != taker)
                both = [(i, b) for b in (giver, taker) for i in [-1, *bins[b]]]
                back = np.concatenate([back[kept], [i for i, _ in both]])
                owner = np.concatenate([owner[kept], [b for _, b in both]])
                size = np.where(back < 0, 0, lengths[back])
                changed = True
            if not bins[giver]:
                spare -= capacity
                room[giver] = -2 * capacity
                open_bins.remove(giver)
    return [b for b in bins if b]


class Pool:
    """Pieces that wait to be packed together, with their token ids."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.clear()

    def clear(self) -> None:
        self.pieces: list[tuple[int | None, int, int]] = []
        self.ids: list[np.ndarray] = []
        self.tokens = 0

    def add(self, key: int | None, piece: int, start: int, ids: np.ndarray) -> None:
        self.pieces.append((key, piece, start))
        self.ids.append(ids)
        self.tokens += len(ids)

    def packed(self) -> Iterator[pa.RecordBatch]:
        """The pool's sequences; the pool is empty afterwards."""
        lengths = np.fromiter(map(len, self.ids), dtype=np.int64, count=len(self.ids))
        bins = improve(best_fit(lengths, self.capacity), lengths, self.capacity)
        for at in range(0, len(bins), 1024):
            some = bins[at : at + 1024]
            order = [i for b in some for i in b]
            ends = np.cumsum([0, *map(len, some)])
            starts = np.cumsum(np.concatenate(([0], lengths[order])))
            first = np.repeat(starts[ends[:-1]], np.diff(ends))
            keys, numbers, begins = zip(*map(self.pieces.__getitem__, order), strict=True)
            pieces = pa.StructArray.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array(begins, pa.int64()),
                 pa.array(lengths[order]), pa.array(starts[:-1] - first)], fields=list(PIECE))
            ids = np.concatenate([self.ids[i] for i in order]).astype("<i4", copy=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(self.next_id, self.next_id + len(some))), pa.array(np.diff(starts[ends]), pa.int32()),
                 pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer((starts[ends] * 4).astype(np.int32)),
                                                                pa.py_buffer(ids)]),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)], ["sequence_id", "tokens", "ids", "pieces"])
            self.next_id += len(some)
        self.clear()
        pa.default_memory_pool().release_unused()


def pack_documents(documents: DataFrame, definition: str, end_id: int, capacity: int, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """All documents as sequences of at most ``capacity`` tokens: ``sequence_id``, ``tokens``, ``ids``, ``pieces``.

    ``tokens`` counts the ids, which are stored as little-endian 32-bit numbers.
    ``definition`` is the content of a byte-level tokenizer's file. ``end_id`` ends every document; a null or empty
    text has only that. A longer document is cut into whole sequences and one shorter first piece. ``pieces`` tells
    for each piece its document's key, its number and first token there, its length and its place in the sequence.
    Repeated or missing keys keep their rows. An empty table gives no sequence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shared.value)
        pool = Pool(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for k, t in zip(*batch.columns, strict=True):
                ids = np.append(tokenizer.encode(t.as_py() or ""), np.int32(end_id))
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    pool.add(k.as_py(), piece, a, ids[a:b])
                    if pool.tokens >= POOL_TOKENS:
                        yield from pool.packed()
        yield from pool.packed()

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = Pool(capacity, SECOND_ROUND + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for all_ids, pieces in zip(*batch.columns, strict=True):
                ids = np.frombuffer(all_ids.as_py(), dtype=np.int32)
                for p in pieces.as_py():
                    pool.add(p["key"], p["piece"], p["start"], ids[p["offset"] : p["offset"] + p["length"]])
            if pool.tokens >= POOL_TOKENS:
                yield from pool.packed()
        yield from pool.packed()

    texts = documents.select(F.col(key).cast("long").alias("k"), F.col(text).cast("string").alias("t"))
    sequences = stored(texts.mapInArrow(tokenise, SEQUENCES), "sequences")
    full = F.col("tokens") >= BADLY_FILLED * capacity
    rest = sequences.where(~full)
    tokens = rest.agg(F.sum("tokens")).first()[0] or 0
    groups = 1 + tokens // POOL_TOKENS
    spread = rest.repartition(groups, F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).select("ids", "pieces")
    return sequences.where(full).unionByName(stored(spread.mapInArrow(repack, SEQUENCES), "repacked-sequences"))


def packed_pieces(sequences: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per piece of the sequences: where it lies and the checksum of its ids as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, ids, pieces = batch.columns
            columns = dict(zip(PIECE.names, pieces.flatten().flatten(), strict=True))
            ends = np.cumsum([0, *pieces.value_lengths().to_pylist()]).tolist()
            starts = (columns["offset"].to_numpy() * 4).tolist()
            stops = ((columns["offset"].to_numpy() + columns["length"].to_numpy()) * 4).tolist()
            sums = []
            for content, a, b in zip(ids, ends, ends[1:], strict=False):
                view = memoryview(content.as_buffer())
                sums += [zlib.crc32(view[i:j]) for i, j in zip(starts[a:b], stops[a:b], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [columns["key"], columns["piece"], columns["start"], columns["length"], pa.array(sums, pa.int64()),
                 pa.array(np.repeat(number.to_numpy(), np.diff(ends))), columns["offset"]],
                ["k", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    columns = "k long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return sequences.select("sequence_id", "ids", "pieces").mapInArrow(run, columns).withColumnRenamed("k", key)
