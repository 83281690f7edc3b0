"""Mixing sources to target weights, down to the word.

Each source gets a budget of words. Its documents are put in an order given by a hash of their keys, which is as good
as random and the same in every run. Running totals of their sizes along that order tell where the budget ends;
budgets above a source's size repeat it. The order is cut into short ranges whose totals are added up first, so no
source is ever sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from townscope.llm.frames import row_hash, stored, unused

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 500


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Words that each source of ``sizes`` (``source``, ``source_size``) gives to a mix as large as all together.

    Sources in code point order, null last, take the weights in turn. No target exceeds ``max_epochs`` times its
    source; what it leaves goes to the others by weight. With the sources ordered by the factor at which they reach
    that limit, the first one that stays below it fixes the factor for all.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = (sizes.withColumn("weight", turn).withColumn("most", F.col("source_size") * float(max_epochs))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    after = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = after.rowsBetween(Window.unboundedPreceding, -1)
    onward = after.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    factor = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              / F.sum("weight").over(onward))
    reached = weighed.withColumn("factor", factor).withColumn(
        "common", F.max(F.when(F.col("factor") <= F.col("full_at"), F.col("factor"))).over(everything))
    return reached.select("*", F.least("most", F.col("weight") * F.col("common")).alias("target")).select(
        *sizes.columns, "target")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row ``key``, ``size``, ``source_size``, ``target`` (double), ``taken``, ``epochs`` and ``rest``, in words.

    ``taken`` is ``epochs`` times the size and ``rest``, what the last epoch takes: all of a document before the cut,
    the first words of the one on the cut and nothing after it. So each source gives exactly its target, rounded.
    Documents without words take nothing. Rows with equal keys are ordered by size, so reruns agree on them too.
    """
    rows = stored(documents.select(F.col(key), F.col(source).alias("_source"), word_count(F.col(text)).alias("size"),
                                   row_hash(F.lit("mix"), F.col(key)).alias("_place")), "mix-sizes")
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / RANGE_ROWS).alias("_ranges"))
    plan = stored(source_targets(sizes, weights, max_epochs).withColumn(
        "_number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix-plan")
    placed = (rows.join(plan, rows["_source"].eqNullSafe(plan["source"]))
              .withColumn("_range", F.floor(F.col("_place") * F.col("_ranges"))))
    totals = placed.groupBy("_number", "_range").agg(F.sum("size").alias("_total"))
    earlier = Window.partitionBy("_number").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_number", "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = (Window.partitionBy("_number", "_range").orderBy("_place", key, "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    start = F.col("_start") + F.col("_within")
    return (placed.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, ["_number", "_range"])
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.greatest(F.lit(0), F.least(
                "size", budget - F.col("epochs") * F.col("source_size") - start)))
            .select(key, "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("rest")).alias("taken"), "epochs", "rest"))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                    key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with its own columns.

    The last copy of the document on a source's cut holds only its first words. Rows that repeat a key are all taken
    as often as the one taken most.
    """
    owner, share, copy = (unused(documents, name) for name in ("owner", "share", "copy"))
    shares = (mix_sources(documents, weights, max_epochs, key, text, source).where("taken > 0")
              .groupBy(F.col(key).alias(owner))
              .agg(F.struct(*[F.max(c).alias(c) for c in ("epochs", "rest", "size")]).alias(share)))
    epochs, rest, size = (F.col(f"{share}.{c}") for c in ("epochs", "rest", "size"))
    partial = (F.col(copy) > epochs) & (rest < size)
    words = F.regexp_extract_all(F.col(text), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    first_words = F.array_join(F.slice(words, F.lit(1), rest.cast("int")), "")
    copies = F.sequence(F.lit(1), epochs + F.when(rest > 0, 1).otherwise(0))
    return (documents.join(shares, documents[key].eqNullSafe(F.col(owner)))
            .withColumn(copy, F.explode(copies))
            .withColumn(text, F.when(partial, first_words).otherwise(F.col(text))).select(documents.columns))
