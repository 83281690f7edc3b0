"""Packed sequences, spelling variants and the conversation trie, compared with plain versions."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from townscope.llm import packing, prefix_trie, queries, spelling

CAPACITY = 64


@pytest.fixture(scope="module")
def definition():
    return queries.vocabulary(queries.PACKED_VOCABULARY)


def test_chunks_have_the_ids_of_the_whole_text(definition):
    """Texts are made up for the test from characters that the pre-tokenizer treats differently."""
    tokenizer, chunks = Tokenizer.from_str(definition), packing.ChunkTokenizer(definition)
    rng = random.Random(1)
    alphabet = list("ab é'st12.,!?-") + [" ", " ", "\n", "\t", "\r", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​",
                                        "가", "<|endoftext|>", "don't", "  \n"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(12)))
        assert chunks.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def made_up_documents() -> list[tuple]:
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["house", "river", "the", "of", "bread\n"], k=rng.randrange(1, 90))), "x", 1)
            for i in range(400)]
    return rows + [(None, "no key", None, 1), (None, None, "x", 2), (5, "again", "x", 3), (5, "again", "x", 3), (900, "", None, 0),
                   (901, None, None, 0), (902, "long " * 3000, None, 0), (903, "x" * 5000, None, 0)]


def test_packed_documents_are_whole_and_few(spark, definition, monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 4000)
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, pieces int")
    sequences = packing.pack_documents(documents, definition, 7, CAPACITY).collect()
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter()
    for key, text, *_ in rows:
        expected[key, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])] += 1
    found, parts = Counter(), []
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    for s in sequences:
        ids = np.frombuffer(s["ids"], "<i4").tolist()
        assert len(ids) == s["tokens"] <= CAPACITY and sum(p["length"] for p in s["pieces"]) == len(ids)
        at = 0
        for p in s["pieces"]:
            assert p["offset"] == at
            at += p["length"]
            parts.append((p["key"] is None, p["key"] or 0, p["piece"], p["start"], ids[p["offset"] : at]))
    for missing, key, piece, start, ids in parts:
        assert piece == 0 or len(ids) == CAPACITY
        if piece == 0 and ids[-1] == 7:
            found[None if missing else key, tuple(ids)] += 1
    for key in (902, 903):
        pieces = sorted(p for p in parts if p[1] == key)
        assert [p[3] for p in pieces] == np.cumsum([0, *(len(p[4]) for p in pieces[:-1])]).tolist()
        found[key, tuple(i for p in pieces for i in p[4])] += 1
    long = {d for d in expected if len(d[1]) > CAPACITY} - {d for d in expected if d[0] in (902, 903)}
    assert {d: n for d, n in found.items() if d not in long} == {d: n for d, n in expected.items() if d not in long}
    tokens = sum(len(d[1]) * n for d, n in expected.items())
    assert sum(s["tokens"] for s in sequences) == tokens
    assert len(sequences) <= ceil(tokens / CAPACITY) * 1.02 + 2
    pieces = packing.packed_pieces(packing.pack_documents(documents, definition, 7, CAPACITY)).where("doc_id = 900").collect()
    assert [(p["start"], p["length"], p["ids_crc32"]) for p in pieces] == [(0, 1, zlib.crc32(b"\7\0\0\0"))]


def test_no_documents_give_no_sequence(spark, definition):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_pieces(packing.pack_documents(documents, definition, 7, CAPACITY)).count() == 0


@pytest.mark.parametrize("sizes", [[6, 5, 5, 4] * 3, [7, 7, 3, 3, 2, 2, 4, 4, 4, 4], [6] * 50, [1] * 95, [5, 5, 4, 4, 3, 3, 3, 3] * 8])
def test_local_search_keeps_items_and_saves_bins(sizes):
    lengths = np.array(sizes)
    start = [[i] for i in range(len(sizes))]
    bins = packing.improve([list(b) for b in start], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(lengths[b].sum() <= 10 for b in bins)
    assert len(bins) <= len(packing.best_fit(lengths, 10)) + 1
    fills = [lengths[b].sum() ** 2 for b in bins]
    assert sum(fills) >= (lengths ** 2).sum()


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], times: int) -> list[tuple]:
    rows = {}
    for w, n in counts.items():
        near = [v for v in counts if one_letter_apart(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= times * n else None
        rows[w] = (form, n, len(near), counts[form] if form else None)

    def root(w: str) -> str:
        while rows[w][0]:
            w = rows[w][0]
        return w

    return sorted((w, form or "", root(w), n, near, form_n or 0) for w, (form, n, near, form_n) in rows.items())


@pytest.mark.parametrize("block", [1 << 13, 16])
def test_variants_equal_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randrange(1, 8))): int(10 ** rng.uniform(0, 4)) for _ in range(600)}
    vocab = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    rows = spelling.group_variants(vocab, 5).collect()
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in rows) == \
        plain_variants(counts, 5)


def test_vocabulary_of_odd_texts(spark):
    documents = spark.createDataFrame(
        [(1, "Éclair éclair ECLAIR3house", "x"), (None, None, "x"), (2, "", "x"), (3, "12 ÷ house-Houses", None), (3, "house", None)],
        "doc_id long, text string, word string")
    counts = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.letter_runs(documents), 1, 1).collect()}
    assert counts == {"Éclair": 1, "éclair": 1, "eclair": 1, "house": 3, "houses": 1, "÷": 1}
    empty = spelling.vocabulary(spelling.letter_runs(documents.limit(0)), 1, 1)
    assert spelling.group_variants(empty, 5).count() == 0


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node: tuple) -> list[tuple]:
        found, waiting = [], [node]
        while waiting:
            found.append(waiting.pop())
            waiting += children[found[-1]]
        return found

    rows = []
    for node in list(members):
        subtree = below(node)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else -1, len(members[node]), len(children[node]),
                     sum(not children[n] for n in subtree),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("range_turns", [1 << 18, 40])
def test_trie_equals_comparing_all_prefixes(spark, monkeypatch, range_turns):
    """Conversations are made up for the test; many begin alike, some are copies and some have no turn."""
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 3)
    rng = random.Random(4)
    turns = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "what?"), ("user", "a longer question")]
    conversations = {c: rng.choices(turns, k=rng.randrange(7)) for c in range(150)}
    conversations |= {c: turns[:2] for c in range(200, 260)} | {300: turns * 40, 301: turns * 40 + turns[:1]}
    rows = [(c, None if i == 0 else i, role or None, text or None, 1) for c, t in conversations.items()
            for i, (role, text) in enumerate(t)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, place int")
    known = spark.createDataFrame([(c,) for c in conversations] + [(0,), (None,)], "conv_id long")
    found = [(r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"],
              r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in prefix_trie.prefix_nodes(table, known).collect()]
    assert sorted(found) == plain_trie(conversations)


def test_no_conversations_give_no_node(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(table).count() == 0
