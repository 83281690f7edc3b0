"""Secrets in documents: fixed patterns, and a battery of randomness tests for what has no known pattern.

The patterns find assignments to secret-like names, access keys and long hexadecimal runs. Every other long run of
key characters is tested. Its encoding is inferred from its characters. A chi-squared test measures how evenly it uses
that alphabet, a runs test how often letters, capitals and digits take turns, and a serial correlation test how little
neighbours have in common. Each gives the chance that words, names or paths look as random. A string is a find if the
combined chance passes a false-discovery bound, computed separately for each class of lengths over all documents, since
short strings can prove less.

All steps are SQL functions on each document's own row; only the histogram of chances is gathered.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from townscope.llm.frames import stored

#: Kind and pattern of the fixed searches. Runs of access and hex characters are whole runs of the least length.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
LEAST_VALUE = 6
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

#: Inferred encodings: pattern, characters in order, and the sum of squared character shares of prose written in them.
ENCODINGS = (
    ("[0-9a-f]+|[0-9A-F]+", "0123456789abcdef", 0.28),
    ("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    (".+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065),
)
#: Standard deviations from random order beyond which a string counts as orderly, such as a repeated pair.
ORDERLY = 3.3
#: What words, names and paths reach: share of neighbours of different kinds, and correlation of neighbours.
USUAL_CHANGES = 0.15
USUAL_CORRELATION = 0.5
CHARACTER_KINDS = "[a-z]+|[A-Z]+|[^a-zA-Z]+"
#: Positions are summed up in stretches of this many matches, so that the time for a text grows little faster than it.
STRETCH = 256
#: Chances are counted in quarters of a power of ten, up to this many.
BINS_PER_POWER = 4
MOST_BINS = 400
#: Least lengths of the classes that have their own false-discovery bound.
LENGTHS = (20, 24, 32, 48, 64, 128)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where a function on arrays needs it for every element."""
    return F.get(F.transform(F.array(value), use), 0)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: an array of start, end (code points) and the group's text.

    The text between the matches gives their places. Null and texts without a match give an empty array.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), values.alias("value")),
                     lambda s: s["hit"].isNotNull())
    span = "struct<start:int,end:int,value:string>"
    empty = F.array().cast(f"array<{span}>")

    def stretch(some: Column) -> Column:
        """The matches of a stretch, counted from its own start, and its length."""
        return F.aggregate(some, F.struct(F.lit(0).alias("at"), empty.alias("found")), lambda done, s: F.struct(
            (done["at"] + F.length(s["gap"]) + F.length(s["hit"])).alias("at"),
            F.array_append(done["found"], F.struct(
                (done["at"] + F.length(s["gap"])).alias("start"),
                (done["at"] + F.length(s["gap"]) + F.length(s["hit"])).alias("end"),
                s["value"].alias("value"))).alias("found")))

    def joined(stretches: Column) -> Column:
        starts = F.aggregate(stretches, F.array(F.lit(0)),
                             lambda done, s: F.array_append(done, F.element_at(done, -1) + s["at"]))
        return F.flatten(F.transform(
            F.filter(F.arrays_zip(stretches.alias("s"), starts.alias("from")), lambda x: x["s"].isNotNull()),
            lambda x: F.transform(x["s"]["found"], lambda m: F.struct(
                (m["start"] + x["from"]).alias("start"), (m["end"] + x["from"]).alias("end"), m["value"].alias("value")))))

    return F.when(text.rlike(pattern), _bound(_in_stretches(steps, stretch), joined)).otherwise(empty)


def _in_stretches(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every ``STRETCH`` items of a list that isn't empty."""
    return _bound(items, lambda bound: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(bound) - 1) / STRETCH).cast("int")),
        lambda i: use(F.slice(bound, i * STRETCH + 1, F.lit(STRETCH)))))


def _apart_from(candidates: Column, known: Column) -> Column:
    """The candidates that overlap no known span. Each stretch of them is compared only with the spans near it."""

    def overlap(a: Column, start: Column, end: Column) -> Column:
        return (a["start"] < end) & (start < a["end"])

    def apart(some: Column) -> Column:
        near = F.filter(known, lambda k: overlap(k, F.get(some, 0)["start"], F.element_at(some, -1)["end"]))
        return _bound(near, lambda spans: F.filter(
            some, lambda c: ~F.exists(spans, lambda k: overlap(k, c["start"], c["end"]))))

    return F.when(F.size(candidates) > 0, F.flatten(_in_stretches(candidates, lambda s: _bound(s, apart)))).otherwise(candidates)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def evidence(value: Column) -> Column:
    """How unlikely words look as random as the string, as minus the power of ten; 0 for orderly strings.

    Each test's chance is an exponential bound, which errs on the side of fewer finds. The runs and correlation tests
    depend on each other, so their chances are merged by their geometric mean, which holds for any dependence; the
    chi-squared test doesn't look at the order, and its chance is multiplied with theirs as Fisher's method does.
    """

    def inferred(of_encoding: list[Column]) -> Column:
        first, second = (value.rlike(f"^(?:{pattern})$") for pattern, *_ in ENCODINGS[:2])
        return F.when(first, of_encoding[0]).when(second, of_encoding[1]).otherwise(of_encoding[2])

    letters = inferred([F.lit(x[1]) for x in ENCODINGS])
    size = inferred([F.lit(float(len(x[1]))) for x in ENCODINGS])
    uneven = inferred([F.lit(len(x[1]) * x[2] - 1.0) for x in ENCODINGS])
    text = inferred([F.lower(value), value, F.translate(value, "-_", "+/")])
    n = F.length(value).cast("double")
    characters = F.split(text, "(?!^)")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(
        F.length(value) - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0)))
    deviation = (size * squares / n - n - (size - 1 + n * uneven)) / F.sqrt(2 * (size - 1) + 4 * n * uneven)
    even = F.when(deviation < 0, deviation * deviation / 2 + math.log(2)).otherwise(0.0)

    changes = (F.regexp_count(text, F.lit(CHARACTER_KINDS)) - 1) / (n - 1)
    same = F.greatest(1 - changes, F.lit(1e-9))
    mixed = F.when(changes > USUAL_CHANGES, (n - 1) * (
        changes * F.log(changes / USUAL_CHANGES) + same * F.log(same / (1 - USUAL_CHANGES)))).otherwise(0.0)

    def in_order(places: Column) -> Column:
        neighbours = F.arrays_zip(F.slice(places, F.lit(1), F.length(value) - 1).alias("a"),
                                  F.slice(places, F.lit(2), F.length(value) - 1).alias("b"))
        high = F.size(F.filter(places, lambda x: x > 0)).cast("double")
        runs = F.size(F.filter(neighbours, lambda x: (x["a"] > 0) != (x["b"] > 0))) + 1
        mean_runs = 2 * high * (n - high) / n + 1
        runs_off = F.abs(runs - mean_runs) / F.sqrt(F.greatest((mean_runs - 1) * (mean_runs - 2) / (n - 1), F.lit(1e-9)))
        correlation = (F.aggregate(neighbours, F.lit(0.0), lambda total, x: total + x["a"] * x["b"])
                       / F.aggregate(places, F.lit(0.0), lambda total, x: total + x * x))
        apart = (math.atanh(USUAL_CORRELATION) - F.atanh(F.greatest(F.least(correlation, F.lit(0.999)), F.lit(-0.999)))) * F.sqrt(n - 3)
        unlike = F.when(apart > 0, apart * apart / 2).otherwise(0.0)
        together = even + F.greatest((mixed + unlike) / 2 - 1, F.lit(0.0))
        irregular = (runs_off <= ORDERLY) & (F.abs(correlation) * F.sqrt(n) <= ORDERLY)
        return F.when(irregular, (together - F.log1p(together)) / math.log(10)).otherwise(0.0)

    return _bound(F.transform(characters, lambda c: F.instr(letters, c) - (size + 1) / 2), in_order)


def _length_class(span: Column) -> Column:
    return F.size(F.filter(F.array(*[F.lit(x) for x in LENGTHS]), lambda least: least <= span["end"] - span["start"]))


def discovery_bounds(tested: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class of ``tested`` (``class``, ``bin``), the lowest bin whose strings all count as finds.

    That is the step-up rule of Benjamini and Hochberg on binned chances: at most ``false_share`` of the finds are
    expected to be false. At most one row for each class reaches the driver.
    """
    counted = tested.groupBy("class", "bin").count()
    above = Window.partitionBy("class").orderBy(F.desc("bin"))
    everything = Window.partitionBy("class")
    share = F.sum("count").over(above) / F.sum("count").over(everything)
    passing = counted.withColumn("share", share).where(
        F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_POWER) <= false_share * F.col("share"))
    return {row["class"]: row["least"] for row in passing.groupBy("class").agg(F.min("bin").alias("least")).collect()}


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.01) -> DataFrame:
    """``key`` and ``spans`` of every row: an array of ``start``, ``kind`` and ``end``, ordered by start and kind.

    ``kind`` is a place in ``KINDS``; places count code points of the whole text, the end excluded. Assignments need
    a value of ``LEAST_VALUE`` characters. The test battery leaves out strings that a pattern has found already.
    Null and empty texts have no spans; repeated rows keep theirs.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(matches(body, PATTERNS["assign"], 2), lambda m: F.length(m["value"]) >= LEAST_VALUE)
    known = F.concat(_spans(assigned, "assign"), _spans(matches(body, PATTERNS["access"]), "access"),
                     _spans(matches(body, PATTERNS["hex"]), "hex"))
    scanned = documents.select(F.col(key), known.alias("known"), matches(body, CANDIDATE).alias("candidates"))
    unknown = _apart_from(F.col("candidates"), F.col("known"))
    tested = F.transform(unknown, lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), _length_class(c).alias("class"),
        F.least(F.floor(evidence(c["value"]) * BINS_PER_POWER), F.lit(MOST_BINS)).cast("int").alias("bin")))
    rows = stored(scanned.select(key, "known", tested.alias("tested")), "secret-candidates")
    bounds = discovery_bounds(rows.select(F.explode("tested").alias("t")).select("t.class", "t.bin"), false_share)
    finds = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    if bounds:
        bound = F.create_map(*[F.lit(x) for pair in bounds.items() for x in pair])
        finds = _spans(F.filter("tested", lambda t: t["bin"] >= bound[t["class"]]), RANDOM)
    return rows.select(key, F.array_sort(F.concat("known", finds)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
