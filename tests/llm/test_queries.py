"""The corpus queries and the whole pipeline over shipped and small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from townscope.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in queries.table(spark, folder, "documents").collect()]


def test_learned_scores_cover_all_documents(spark, folder, documents):
    labels = {r["doc_id"]: r["quality"] for r in queries.table(spark, folder, "labels").collect()}
    rows = queries.quality_scores(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d for d, *_ in documents)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    judged = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert np.mean(judged) > 0.8
    texts = {r["doc_id"]: (r["text"], r["lang"]) for r in queries.table(spark, folder, "documents").collect()}
    found = queries.document_languages(spark, folder).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(d for d, *_ in documents)
    right = [r["lang_pred"] == texts[r["doc_id"]][1] for r in found if r["held_out"] and texts[r["doc_id"]][1]
             and len(texts[r["doc_id"]][0] or "") > 50]
    assert np.mean(right) > 0.9


def test_source_mix_meets_its_targets(spark, folder, documents):
    sizes = defaultdict(int)
    for _, text, source in documents:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text))
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weights, fixed, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            break
        fixed |= {s: 3.0 * sizes[s] for s in over}
    targets = fixed | share
    rows, source_of = queries.source_mix(spark, folder).collect(), {d: s for d, _, s in documents}
    taken = defaultdict(int)
    for r in rows:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    for source in order:
        assert abs(taken[source] - targets[source]) <= 1


def test_secret_counts_and_checksums(spark, folder, documents):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    expected = Counter()
    for key, text, _ in documents:
        spans = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, group, least) in enumerate(kinds)
                       for m in pattern.finditer(text) if len(m[group]) >= least)
        counts = [sum(n == i for _, n, _ in spans) for i in range(3)]
        expected[key, *counts, hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest()] += 1
    found = queries.secrets(spark, folder).collect()
    assert Counter((r["doc_id"], r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in found) == expected


def test_tokens_are_those_of_the_tokenizers(spark, folder, documents):
    def ids(name: str, end: int) -> Counter:
        tokenizer = Tokenizer.from_str(queries.vocabulary(name))
        return Counter((k, zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, end], "<u4").tobytes()))
                       for k, t, _ in documents)

    rows = queries.token_shards(spark, folder).collect()
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in rows) == ids(queries.VOCABULARY, queries.END_ID)
    assert sorted(r["start"] for r in rows)[-1] + max((r["start"], r["n_tokens"]) for r in rows)[1] == sum(r["n_tokens"] for r in rows)
    whole = ids(queries.PACKED_VOCABULARY, queries.PACKED_END_ID)
    pieces = queries.packed_documents(spark, folder).collect()
    lone = Counter((r["doc_id"], r["ids_crc32"]) for r in pieces)
    long = {r["doc_id"] for r in pieces if r["piece"]}
    assert {k: n for k, n in lone.items() if k[0] not in long} == {k: n for k, n in whole.items() if k[0] not in long}
    fills = Counter()
    for r in pieces:
        fills[r["sequence_id"]] += r["length"]
    assert max(fills.values()) <= queries.SEQUENCE_TOKENS
    assert len(fills) <= sum(fills.values()) / queries.SEQUENCE_TOKENS * 1.02 + 2


def test_best_matches_equal_all_products(spark, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in queries.table(spark, folder, "embeddings").collect()]
    rows = [(k, v) for k, v in rows if v is not None and None not in v and np.isfinite(np.array(v, dtype=float)).all()]
    whole = [(k, np.floor(256 * np.array(v, dtype=np.float64)).astype(np.int64)) for k, v in rows]
    expected = []
    for q, v in whole:
        if q is not None and q % 50 == 0:
            scores = sorted((-int(v @ w), k) for k, w in whole if k != q and len(v) == len(w))[:5]
            expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(scores, 1)]
    found = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in queries.best_matches(spark, folder).collect()]
    assert sorted(found) == sorted(expected)


def prose(rng: random.Random, words: str) -> str:
    return " ".join(rng.choice(words.split()) for _ in range(60)) + "."


def test_pipeline_drops_only_what_each_stage_is_for(spark, tmp_path):
    """Documents and the question are made up for the test."""
    rng = random.Random(8)
    english = "the house of a river and some people were walking to their old garden with bread while children sang"
    german = "das haus und der fluss sind für viele menschen im alten garten mit brot nicht schön weil kinder singen"
    rows = [(i, prose(rng, german if i % 2 else english), "de" if i % 2 else "en", "web") for i in range(200)]
    question = "How many litres of paint does a careful painter need for seven wooden fences beside the northern harbour?"
    rows += [(300, rows[4][1], "en", "web"), (301, rows[4][1].upper(), "en", "web"), (302, "12345 67890", "en", "web"),
             (303, None, None, None), (304, "", "en", "web"), (305, f"{rows[6][1]} {question} {rows[8][1]}", "en", "web")]
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], fields)
    for name, some in (("full", table), ("empty", table.limit(0))):
        some.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    assert {r["doc_id"] for r in found} == set(range(200))
    assert sum(r["n_tokens"] for r in found) == max(r["start"] + r["n_tokens"] for r in found)
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
