"""Near-duplicates, benchmark leaks, top-k search, secrets: compared with brute force."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from townscope.llm import decontamination, secret_scan, simhash, topk

DOCUMENTS = "doc_id long, text string, source string, fingerprint string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def slow_fingerprint(text: str | None) -> int:
    parts = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not parts:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(max(1, len(parts) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies() -> list[tuple]:
    rows = [(i, " ".join(words(i, 40)), "s", None) for i in range(40)]
    for i in range(100, 400):
        copy = words(7, 3000)
        copy[i] = "changed"
        rows.append((i, " ".join(copy), "s", None))
    return rows + [(500, None, None, None), (501, "", "s", None), (502, " \t", "s", None), (3, rows[3][1], "s", None),
                   (503, "One Word", "s", None), (504, "one word", "s", None), (None, "no key", "s", None)]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rows = near_copies()
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    prints = [slow_fingerprint(r[1]) for r in rows]
    groups = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and groups[i] != groups[j]:
                old, new = groups[i], groups[j]
                groups = [new if g == old else g for g in groups]
    smallest = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    expected = [(str(r[0]), prints[i], str(smallest[groups[i]])) for i, r in enumerate(rows)]
    assert sorted((str(r[0]), r[1] % (1 << 64), str(r[2])) for r in found) == sorted(expected)
    assert len({g for r, g in zip(rows, groups) if 100 <= (r[0] or 0) < 400}) < 300


def test_one_document_of_each_group_stays(spark):
    documents = spark.createDataFrame(near_copies(), DOCUMENTS)
    groups = {r["component_id"] for r in simhash.near_duplicates(documents).collect()}
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, groups))
    assert simhash.keep_one_of_each(documents.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100)]
    star = [(1000 - i, 1001) for i in range(100)]
    roots = simhash.connected(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert len({r["root"] for r in roots if r["node"] <= 100}) == 1
    assert len({r["root"] for r in roots}) == 2 and len(roots) == 202


def test_leaks_with_other_numbers_and_names(spark):
    question = ("A train leaves the station at 60 km per hour and Anna walks after it at 5 km per hour, so how far is the "
                "train from Anna after 5 hours of walking along the track?")
    swapped = question.replace("60", "80").replace("5", "7").replace("Anna", "Bruno")
    broken = swapped.replace("after 7", "after 9")
    filler = " ".join(words(1, 200))
    rows = [(1, f"{filler}. {question} {filler}"), (2, f"{filler}. {swapped} {filler}"), (3, filler), (4, None), (5, ""),
            (6, f"{filler}. {broken} {filler}"), (7, question.upper()), (1, filler), (8, "so it is"),
            (9, question.lower()), (10, question.title()), (11, swapped.replace(" ", "\n  "))]
    documents = spark.createDataFrame([(*r, "s", None) for r in rows], DOCUMENTS)
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "tiny little question here")],
                                      "item_id long, text string")
    found = {r["doc_id"]: r["share"] for r in decontamination.leaked_questions(documents, benchmark).collect()}
    assert {1, 2} <= set(found) and not {3, 4, 5, 8} & set(found)
    assert found[1] == found[2] == 1.0 and found.get(6, 0) < 1
    assert [found.get(i) for i in (7, 9, 10, 11)] == [1.0] * 4
    clean = decontamination.keep_clean(documents, benchmark)
    assert clean.columns == documents.columns and {3, 4, 5, 8} <= {r["doc_id"] for r in clean.collect()}
    assert decontamination.leaked_questions(documents, benchmark.limit(0)).count() == 0


def test_leaks_of_questions_made_mostly_of_numbers(spark):
    sums, order = "What is 12 * 7 + 5?", "Sort 12, 7, 5, 31, 8."
    long = "Add 3, 14, 15, 92, 65, 35, 89, 79, 32 and then give the sum of them all as one number"
    texts = [f"so {sums} yes", f"so {order.upper()} yes", "What is 13 * 7 + 5?", "Sort 12, 7, 5, 31, 9.", "12, 7, 5, 31, 8",
             long, long.replace("3", "4")]
    documents = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(texts)], DOCUMENTS)
    benchmark = spark.createDataFrame([(1, sums), (2, order), (3, long)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in decontamination.leaked_questions(documents, benchmark).collect()}
    assert found == {(0, 1): 1.0, (1, 2): 1.0, (5, 3): 1.0, (6, 3): 1.0}


def test_top_k_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 256]) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)] + [(2000, None), (2001, [float("nan")] * 6), (2002, [None] * 6)]
    frame = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, score int")
    whole = frame.withColumn("embedding", topk.quantised(F.col("embedding")))
    found = sorted(map(tuple, topk.exact_top_k(whole, F.col("vec_id") % 50 == 0).collect()))
    usable = [(i, np.floor(np.array(v) * 256)) for i, v in vectors if i < 2000]
    expected = []
    for i, v in usable:
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for j, w in usable if j != i)[:5]
            expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert found == sorted(expected)
    few = topk.exact_top_k(whole.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert topk.exact_top_k(whole.limit(0), F.lit(True)).count() == 0


def test_query_blocks_are_never_gathered_to_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    monkeypatch.setattr(topk, "PART_BYTES", 400)
    rows = np.random.default_rng(3).integers(-50, 50, (400, 4)).astype(float)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = topk.exact_top_k(table, F.col("vec_id") % 10 == 0, 1)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    scores = rows @ rows.T - np.diag([np.inf] * 400)
    assert sorted((r["query_id"], r["vec_id"]) for r in found.collect()) == [(i, int(scores[i].argmax())) for i in range(0, 400, 10)]


def test_secret_spans_equal_regular_expressions(spark):
    """All credentials here are made up for the test."""
    key = "AKIA" + "ABCDEFGH23456789"
    texts = [f'ä {key} token = "0123456789abcdef01234567" x', "secret = token: abcdefgh", "PassWord:'abc' api-key=1234567",
             None, "", "api_key=qwertz12 passwd=zzzzzz secret:yyyyyy", "deadbeef" * 3 + "g" + "AKIASHORT", "no secrets here",
             f"value kX9fQ2mZ7rT4wB8vN3cY6hJ1pL5sD0gA end {'abcdefgh' * 5} thisisaverylongwordwithoutanymeaning"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = {"assign": (re.compile(secret_scan.PATTERNS["assign"], re.A), 2, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
                "hex": (re.compile("[0-9a-f]+"), 0, 24)}
    found = secret_scan.find_secrets(frame).select("doc_id", secret_scan.spans_text(F.col("spans")).alias("s")).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (p, group, least)) in enumerate(patterns.items())
                 for m in p.finditer(text) if len(m[group]) >= least]
        assert [s for s in row["s"].split(",") if s and "random" not in s] == [s[2] for s in sorted(spans)]
    extra = {r["doc_id"]: re.findall(r"random:(\d+):(\d+)", r["s"]) for r in found}
    assert extra[8] == [("6", "38")] and not any(extra[i] for i in range(8))


def test_random_key_right_after_an_equals_sign(spark):
    """The key is made up for the test."""
    name, key = "STORAGE_ACCESS_KEY=", "kX9fQ2mZ7rT4wB8vN3cY6hJ1pL5sD0gAuE7iRz2W"
    frame = spark.createDataFrame([(1, f"export {name}{key}")], "doc_id long, text string")
    start = len("export ") + len(name)
    found = secret_scan.find_secrets(frame).select(secret_scan.spans_text(F.col("spans")).alias("s")).first()
    assert found["s"] == f"random:{start}:{start + len(key)}"


def test_short_random_keys_are_found_among_long_names(spark):
    """Keys and names are made up for the test."""
    rng = random.Random(7)
    words = "configuration manager user account service payment house river people garden street document history".split()
    forms = [lambda k: "".join(k), lambda k: "".join(w.title() for w in k), lambda k: "/".join(k) + "/2024",
             lambda k: "_".join(k).upper(), lambda k: "-".join(k) + "-38812"]
    names = [rng.choice(forms)([rng.choice(words) for _ in range(4)]) for _ in range(4000)]
    keys = ["".join(rng.choices(secret_scan.ENCODINGS[2][1], k=size)) for size in (24, 28, 32, 40) for _ in range(15)]
    frame = spark.createDataFrame(list(enumerate(names + [f"KEY={k}" for k in keys])), "doc_id long, text string")
    found = {r["doc_id"] for r in secret_scan.find_secrets(frame).where(F.size("spans") > 0).collect()}
    assert len([d for d in found if d < len(names)]) <= 2
    assert len([d for d in found if d >= len(names)]) >= 48


def test_texts_with_very_many_matches(spark):
    text = "deadbeef0123456789abcdef01 thisisaverylongwordwithoutanymeaning " * 3000
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s["start"], s["end"]) for s in row["spans"]] == [(i * 64, i * 64 + 26) for i in range(3000)]
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_top_k_completes_few_scores():
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (20, 64))
    rows = np.floor(centres[rng.integers(0, 20, 2000)] + rng.normal(0, 30, (2000, 64)))
    queries, scores = rows[:40], rows[:40] @ rows.T
    cutoffs = np.sort(scores[:, :: topk.FIRST_ROWS], axis=1)[:, -5].astype(float)
    query, row, found = topk.sufficient_scores(queries, rows, cutoffs)
    assert len(found) < scores.size / 4 and (found == scores[query, row]).all()
    assert set(zip(*np.nonzero(scores >= cutoffs[:, None]))) <= set(zip(query, row))
    huge = topk.sufficient_scores(*topk._whole_numbers(queries * 2.0**24, rows * 2.0**24), cutoffs * 2.0**48)
    assert (huge[2] == scores[huge[0], huge[1]].astype(np.int64) << 48).all()
