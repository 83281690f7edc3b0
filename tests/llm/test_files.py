"""Source mix, WARC conversion and token shards: exact budgets and round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from townscope.llm import arc, mixing, queries, tokens
from townscope.llm.frames import new_folder


def test_mix_meets_every_budget(spark):
    rows = [(i, " ".join(["w"] * (i % 50)), s, i) for i, s in enumerate(["big"] * 3000 + ["a"] * 20 + ["b"] * 9 + [None] * 40)]
    rows += [(9000, None, "a", 1), (9001, "", "empty", 1), (5, "w w", "big", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix = mixing.mix_sources(documents)
    found = mix.collect()
    assert len(found) == len(rows) and sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(documents).collect()))
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    sizes, taken, targets = {}, {}, {}
    for r in found:
        at = (r["source_size"], r["target"])
        sizes[at] = sizes.get(at, 0) + r["size"]
        taken[at] = taken.get(at, 0) + r["taken"]
    assert all(size == at[0] and abs(taken[at] - at[1]) <= 0.5 for at, size in sizes.items())
    assert sum(taken.values()) == pytest.approx(sum(sizes.values()), abs=len(sizes))
    capped = [at for at in sizes if at[1] == 3 * at[0]]
    assert len(capped) >= 3
    copies = mixing.mixed_documents(documents.where("doc_id <> 5"))
    words = copies.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    expected = mixing.mix_sources(documents.where("doc_id <> 5")).agg(F.sum("taken")).first()[0]
    assert copies.columns == documents.columns and words == expected
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def arc_file(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """An ARC file made up for the test, with a stray line between records."""
    names = f"{version} 0 test\n{arc.FIELDS[version]}\n".encode()
    more = "" if version == 1 else "200 - - 0 test.arc "
    parts = [f"filedesc://test.arc 0.0.0.0 20200102030405 text/plain {more}{len(names)}\n".encode() + names + b"\n"]
    for url, payload in records:
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
        parts.append(f"{url} 1.2.3.4 20200102030405 text/html {more}{len(block)}\n".encode() + block + b"\nstray line\n")
    return b"".join(parts)


def test_arc_becomes_warc_with_repeated_payloads_once(spark):
    long, short = b"\xff\r\n\r\n\x00WARC/1.0" * 200, b"short"
    files = [("a.arc", arc_file(1, [("http://x/1", long), ("http://x/2", short), ("http://x/3", b"")])),
             ("b.arc", arc_file(2, [("http://x/4", long), ("http://x/5", short), ("http://x/6", long + b"!")])), ("c", None),
             ("d", b"")]
    records = arc.converted(spark.createDataFrame(files, "path string, content binary"))
    path = new_folder(spark, "test-warc")
    arc.write_warc(records, path, F.col("uri"))
    found = {r["uri"]: r for r in arc.read_warc(spark, path).collect()}
    payloads = {f"http://x/{i + 1}": p for i, p in enumerate([long, short, b"", long, short, long + b"!"])}
    assert set(found) == set(payloads)
    for uri, payload in payloads.items():
        assert (found[uri]["payload_bytes"], found[uri]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[uri]["record_type"] == ("revisit" if uri == "http://x/1" else "response")
        assert found[uri]["date"] == "2020-01-02T03:04:05Z"
    assert found["http://x/1"]["refers_to"] == found["http://x/4"]["record_id"]
    assert found["http://x/1"]["refers_to_uri"] == "http://x/4"


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(1).choice([0, 3, 7, 2, 40000, 65], 9000, p=[0.5, 0.2, 0.1, 0.1, 0.05, 0.05]).astype(np.uint32)
    shard = tokens.TokenShard(tokens.pack_shard(4, 2, [1, None], np.array([4000, 5000]), ids))
    assert (shard.tokens() == ids).all() and (shard.partition, shard.sequence) == (4, 2)
    for token in (0, 7, 65, 40000):
        places = np.flatnonzero(ids == token)
        assert shard.count(token) == len(places) and shard.count(token, 4097) == (places < 4097).sum()
        assert [shard.find(token, n) for n in (0, len(places) - 1)] == [places[0], places[-1]]
    assert [shard.token(i) for i in (0, 4095, 4096, 8999)] == ids[[0, 4095, 4096, 8999]].tolist()
    assert shard.count(5) == 0
    with pytest.raises(IndexError):
        shard.find(5, 0)


def test_token_shards_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    texts = ["Plain words, and more.", None, "", "It's <|endoftext|> a.b don't (x) ÉTÉ été! 'S ΑΣ \x1c 12 ªb ÷", "Plain words, and more.",
             "word " * 5000]
    rows = [(9 - i, t, "s") for i, t in enumerate(texts)] + [(None, "no key", "s"), (9, "again", "s")]
    found = queries.tokenised(spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    at = 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    for (key, text, _), row in zip(ordered, sorted(found, key=lambda r: r["start"]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_ID], "<u4")
        assert tuple(row) == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert queries.tokenised(spark.createDataFrame([], "doc_id long, text string")).count() == 0
