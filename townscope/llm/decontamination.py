"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, units and names turn into typed slots, all else into lower-case words. Windows of
each benchmark template are looked up by hash among the windows of all documents. A question that was given new
parameters keeps its template, but must swap them consistently: where the question repeats a value, the document has
to repeat its own. The windows that pass tell how much of a question a document holds.

Capitals tell names from words, so copies in other capitals have other templates. Each window is therefore looked up in
a second form too, in which names are plain words. Windows made mostly of slots would match any list of numbers, so they
count only where the slots hold the same values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.frames import stored

#: Private-use characters that open a slot of each type, and the one that closes it.
NUMBER, UNIT, NAME, CLOSE = "\ue001", "\ue002", "\ue003", "\ue004"
UNITS = ("km", "cm", "mm", "m", "miles?", "feet", "inch(?:es)?", "kg", "mg", "g", "pounds?", "lbs?", "tons?", "litres?",
         "liters?", "ml", "l", "hours?", "hrs?", "minutes?", "mins?", "seconds?", "secs?", "days?", "weeks?", "months?",
         "years?", "dollars?", "euros?", "cents?", "percent", "mph", "kmh", "degrees?")
#: Slot type, pattern and what to put in place of each match, applied in this order.
SLOTS = (
    (r"(?<=[\p{Ll},;]\x20)\p{Lu}\p{M}*\p{Ll}[\p{L}\p{M}]*+(?!\d)", f" {NAME}$0{CLOSE} "),
    (r"(?<=\d\x20?)(?i:" + "|".join(UNITS) + r")(?![\p{L}\p{N}])", f" {UNIT}$0{CLOSE} "),
    (r"(?<![-\p{L}])\d+(?:[.,:]\d+)*", f" {NUMBER}$0{CLOSE} "),
)
#: White space other than a single plain space.
WIDE_SPACE = r"[\s\p{Z}&&[^\x20]][\s\p{Z}]*|\x20[\s\p{Z}]+"
TOKEN = f"[{NUMBER}-{NAME}][^{CLOSE}]*" + r"|[\p{L}\p{M}]+"

WINDOW = 8
BROADCAST_ROWS = 1_000_000


def template(text: Column) -> Column:
    """The words and slots of a text in order; slots keep their values. Null gives an empty array.

    A name is a capitalised word that follows a lower-case one, so the first word of a sentence is none. Any white
    space counts as one space.
    """
    text = F.regexp_replace(text, WIDE_SPACE, " ")
    for pattern, slot in SLOTS:
        text = F.regexp_replace(text, pattern, slot)
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), F.array().cast("array<string>"))


def is_slot(token: Column) -> Column:
    return F.substring(token, 1, 1).between(NUMBER, NAME)


def word_hashes(tokens: Column) -> Column:
    """A hash for each token; slots of one type are equal, and so are words that differ in case."""
    return F.transform(tokens, lambda t: F.xxhash64(F.when(is_slot(t), F.substring(t, 1, 1)).otherwise(F.lower(t))))


def plain_hashes(tokens: Column) -> Column:
    """Like ``word_hashes``, but names are words."""
    return word_hashes(F.transform(tokens, lambda t: F.ltrim(t, F.lit(NAME))))


def exact_hashes(tokens: Column) -> Column:
    """Like ``plain_hashes``, but numbers and units keep their values."""
    return F.transform(tokens, lambda t: F.xxhash64(F.lower(F.ltrim(t, F.lit(NAME)))))


def window_hashes(hashes: Column, length: int) -> Column:
    """A hash for each window of ``length`` tokens; an empty array when there are fewer."""
    starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(1), F.size(hashes) - length + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(length))))


def question_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Windows of the benchmark: ``item``, ``length``, ``item_at``, ``exact``, ``window``, ``slots``, ``of``, ``loose_of``.

    Items shorter than a window are one window; items without words or slots give none. ``exact`` windows are more than
    half slots and match only with the same values. The others have a second row with names as words if they hold any;
    their ``slots`` are place and value of each slot. ``of`` counts the item's windows, ``loose_of`` those not exact.
    """
    whole = benchmark.select(F.col(item).alias("item"), template(F.col(text)).alias("tokens")).where("size(tokens) > 0")
    whole = whole.withColumn("length", F.least(F.lit(WINDOW), F.size("tokens"))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("tokens") - F.col("length") + 1)))
    part = F.slice("tokens", F.col("start"), F.col("length"))
    slots = F.filter(F.transform(part, lambda t, i: F.struct(i.alias("place"), F.lower(t).alias("value"))),
                     lambda s: is_slot(s["value"]))
    cut = (whole.select("item", "length", (F.col("start") - 1).alias("item_at"), part.alias("part"), slots.alias("slots"))
           .withColumn("exact", F.expr("size(slots) * 2 > length")))

    def form(hashes: Column, kept: Column) -> Column:
        return F.struct(F.xxhash64(hashes).alias("window"), kept.alias("slots"))

    loose = F.array(form(word_hashes(F.col("part")), F.col("slots")),
                    form(plain_hashes(F.col("part")), F.filter("slots", lambda s: ~s["value"].startswith(NAME))))
    same = F.array(form(exact_hashes(F.col("part")), F.filter("slots", lambda s: F.lit(False))))
    cut = cut.select("item", "length", "item_at", "exact", F.inline(F.when(F.col("exact"), same).otherwise(
        F.array_distinct(loose))))
    totals = cut.groupBy("item").agg(F.count_distinct("item_at").alias("of"), F.count_distinct(
        F.when(~F.col("exact"), F.col("item_at"))).alias("loose_of"))
    return cut.join(totals, "item")


def document_windows(documents: DataFrame, key: str, text: str, length: int, exact: bool) -> DataFrame:
    """``key``, ``doc_at`` and ``window`` of the documents, a row for each different form of a window.

    Names are slots in the first form and words in the second. With ``exact`` there is a third, which keeps all values.
    """
    tokens = documents.select(F.col(key).alias("key"), template(F.col(text)).alias("tokens"))

    def where_any(has: Callable[[Column], Column], hashes: Column) -> Column:
        return F.when(F.exists("tokens", has), hashes).otherwise(F.array().cast("array<bigint>"))

    forms = [word_hashes(F.col("tokens")), where_any(lambda t: t.startswith(NAME), plain_hashes(F.col("tokens")))]
    if exact:
        forms.append(where_any(is_slot, exact_hashes(F.col("tokens"))))
    names = [f"form{i}" for i in range(len(forms))]
    # The hashes are columns of their own, or they would be computed again for each window.
    hashed = tokens.select("key", *[f.alias(n) for f, n in zip(forms, names)])
    windows = F.arrays_zip(*[window_hashes(F.col(n), length).alias(n) for n in names])
    placed = hashed.select("key", F.posexplode(windows).alias("doc_at", "at"))
    first, others = F.col("at.form0"), [F.col(f"at.{n}") for n in names[1:]]
    differs = reduce(or_, [~o.eqNullSafe(first) & o.isNotNull() for o in others])
    window = F.explode(F.when(differs, F.array_compact(F.array_distinct(F.array(first, *others)))).otherwise(F.array(first)))
    return placed.select("key", "doc_at", window.alias("window"))


def inconsistent(found: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``item`` and ``shift`` of the matches that give one value of a question two different ones."""
    keys = found.select("key").distinct()
    values = (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(keys, "key", "left_semi")
              .select("key", F.posexplode(template(F.col("text"))).alias("at", "here")).where(is_slot(F.col("here")))
              .withColumn("here", F.lower("here")))
    asked = (found.select("key", "item", "shift", "doc_at", F.explode("slots").alias("slot"))
             .select("key", "item", "shift", (F.col("doc_at") + F.col("slot.place")).alias("at"), "slot.value"))
    return (asked.join(values, ["key", "at"]).groupBy("key", "item", "shift", "value")
            .agg(F.min("here").alias("least"), F.max("here").alias("most")).where("least <> most")
            .select("key", "item", "shift").distinct())


def leaked_questions(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.3, key: str = "doc_id",
                     text: str = "text", item: str = "item_id") -> DataFrame:
    """``key``, ``item`` and ``share`` for each document that holds ``least_share`` of a question's windows or more.

    The share is that of all windows or of those that may hold other values, whichever is larger, so a question with
    many numbers is found as a plain copy and with new numbers.
    The benchmark's windows are broadcast up to ``BROADCAST_ROWS`` of them; beyond that they are joined by shuffle.
    Null and empty texts match nothing. Rows that repeat a key count as one document.
    """
    asked = stored(question_windows(benchmark, item, text), "question-windows")
    lengths = {row["length"]: row["exact"] for row in asked.groupBy("length").agg(F.max("exact").alias("exact")).collect()}
    small = asked.count() <= BROADCAST_ROWS
    parts = []
    for length, exact in sorted(lengths.items()) or [(WINDOW, False)]:
        own = asked.where(F.col("length") == length)
        held = document_windows(documents, key, text, length, exact)
        parts.append(held.join(F.broadcast(own) if small else own, "window"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = stored(found.withColumn("shift", F.col("doc_at") - F.col("item_at")).drop("window", "length"), "leaks")
    slotted = found.where("size(slots) > 0")
    if not slotted.isEmpty():
        wrong = stored(inconsistent(slotted, documents, key, text), "inconsistent-leaks")
        found = found.where("size(slots) = 0").unionByName(
            slotted.join(wrong, ["key", "item", "shift"], "left_anti").select(found.columns))
    held = (found.select("key", "item", "item_at", "exact", "of", "loose_of").distinct().groupBy("key", "item")
            .agg(F.count(F.lit(1)).alias("all"), F.count_if(~F.col("exact")).alias("loose"),
                 F.max("of").alias("of"), F.max("loose_of").alias("loose_of")))
    share = F.greatest(F.col("all") / F.col("of"), F.try_divide("loose", "loose_of"))
    return (held.withColumn("share", share).where(F.col("share") >= least_share)
            .select(F.col("key").alias(key), F.col("item").alias(item), "share"))


def keep_clean(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.3, key: str = "doc_id",
               text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents that hold no question of the benchmark; those without a key stay."""
    leaks = leaked_questions(documents, benchmark, least_share, key, text, item).select(key).distinct()
    return documents.join(leaks, key, "left_anti").select(documents.columns)
