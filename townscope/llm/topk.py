"""Exact top-k search by inner product, in three phases with a uniform threshold.

First every part of the table gives, for each query, the best scores among one in ``FIRST_ROWS`` of its rows. The k-th
best of all these is a safe cutoff, since k rows reach it. In the second phase every part adds up the scores over half of
the components and collects the entries that can still reach the cutoff, whatever the other half adds. Only their
remaining scores are computed, which makes them exact. Queries and rows travel in packed blocks; no score list is ever
held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from townscope.llm.frames import row_hash, stored

QUERY_BLOCK = 512
ROW_BLOCK = 2048
FIRST_ROWS = 8
# Most bytes of query vectors that meet a row block in one part of the work.
PART_BYTES = 1 << 26
EXACT = float(1 << 53)


def quantised(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) of every component as doubles; null when the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def _blocks(rows: DataFrame, size: int, number: str) -> DataFrame:
    """Rows (``id``, ``v``) in blocks of about ``size``: ``number``, ``ids`` and ``vectors`` as lists."""
    count = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.floor(row_hash(F.lit("block"), F.col("id")) * count).cast("int").alias(number))
            .agg(F.collect_list(F.struct("id", "v")).alias("rows"))
            .select(number, F.col("rows.id").alias(f"{number}_ids"), F.col("rows.v").alias(f"{number}_vectors")))


def _matrix(vectors: pa.Scalar, width: int = 0) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    lists = vectors.values
    lengths = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    width = max(width, int(lengths.max(initial=0)))
    if len(flat) == width * len(lengths):
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _whole_numbers(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in a type in which all their products and sums are exact."""
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    return (queries, rows) if bound < EXACT else (queries.astype(np.int64), rows.astype(np.int64))


def sufficient_scores(queries: np.ndarray, rows: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, row numbers and exact scores of all entries that could reach their query's cutoff.

    The components that matter most are added up for all entries. The rest can add no more than the product of the
    lengths of both vectors there; entries that stay below the cutoff even so are never completed.
    """
    order = np.argsort(-np.square(queries, dtype=float).sum(axis=0) * np.square(rows, dtype=float).sum(axis=0), kind="stable")
    half = (len(order) + 1) // 2
    partial = queries[:, order[:half]] @ rows[:, order[:half]].T
    other_queries, other_rows = queries[:, order[half:]], rows[:, order[half:]]
    most = np.outer(*(np.sqrt(np.square(x, dtype=float).sum(axis=1)) * (1 + 1e-9) for x in (other_queries, other_rows)))
    enough = partial + most >= (cutoffs - np.abs(cutoffs) * 1e-9)[:, None]
    found, scores = [], []
    for query, reaching in enumerate(enough):
        found.append(np.flatnonzero(reaching))
        scores.append(partial[query, found[-1]] + other_rows[found[-1]] @ other_queries[query])
    numbers = np.repeat(np.arange(len(found)), [len(f) for f in found])
    return numbers, np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate([*scores, np.zeros(0, partial.dtype)])


def _leaders(scores: np.ndarray, k: int) -> np.ndarray:
    """Column numbers of the k highest scores of each row, in any order."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k :]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the k best rows for each query row.

    The score is the inner product of the vectors, which must hold whole numbers as doubles; a query's own key is no
    candidate. Ties go to the smaller key. Fewer rows than k give fewer ranks. Null vectors and keys take no part;
    shorter vectors count as filled up with zeros. Each row that repeats a key is a candidate; as a query it counts once.
    """
    usable = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull())
    rows = stored(usable.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("q")),
                  "vectors")
    queries = stored(_blocks(rows.where("q").groupBy("id").agg(F.min("v").alias("v")), QUERY_BLOCK, "query"), "query-blocks")
    blocks = stored(_blocks(rows.select("id", "v"), ROW_BLOCK, "row"), "row-blocks")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    query_parts = max(1, -(-queries.count() * QUERY_BLOCK * width * 8 // PART_BYTES))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_parts = max(1, min(blocks.count(), -(-2 * tasks // query_parts)))

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(f"{own}_part", F.col(own) % parts)
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def against_all_blocks(asking: DataFrame) -> DataFrame:
        """Each query block beside each row block.

        Both sides are dealt to the parts of a grid, so a block is copied to few tasks.  The copies look small to Spark,
        which would gather them in the driver to broadcast them; the hint makes it shuffle them.
        """
        return dealt(blocks, "row", row_parts, "query", query_parts).join(
            dealt(asking, "query", query_parts, "row", row_parts).hint("merge"), ["query_part", "row_part"])

    def scored(batches: Iterator[pa.RecordBatch], final: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at = {name: batch.column(name)[i] for name in batch.schema.names}
                query_ids, row_ids = (at[f"{x}_ids"].values.to_numpy() for x in ("query", "row"))
                asked = _matrix(at["query_vectors"])
                held = _matrix(at["row_vectors"], asked.shape[1])
                if held.shape[1] > asked.shape[1]:
                    asked = np.pad(asked, ((0, 0), (0, held.shape[1] - asked.shape[1])))
                asked, held = _whole_numbers(asked, held)
                if final:
                    query, row, score = sufficient_scores(asked, held, at["query_cutoffs"].values.to_numpy())
                else:
                    held, row_ids = held[::FIRST_ROWS], row_ids[::FIRST_ROWS]
                    total = asked @ held.T
                    row = _leaders(total, k + 1).ravel()
                    query = np.repeat(np.arange(len(asked)), len(row) // max(1, len(asked)))
                    score = total[query, row]
                other = query_ids[query] != row_ids[row]
                query, row, score = query[other], row[other], score[other]
                found = pd.DataFrame({"q": query_ids[query], "id": row_ids[row], "s": score})
                order = np.lexsort((found["id"], -found["s"].to_numpy(), query))
                found = found.iloc[order]
                found = found[found.groupby(query[order]).cumcount() < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["q"], pa.int64()), pa.array(found["id"], pa.int64()),
                     pa.array(found["s"].astype(np.int64), pa.int64())], ["q", "id", "s"])

    kind = "q long, id long, s long"
    best = Window.partitionBy("q").orderBy(F.desc("s"), "id")
    first = against_all_blocks(queries).mapInArrow(lambda b: scored(b, False), kind)
    kth = (first.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k)
           .groupBy("q").agg(F.when(F.count(F.lit(1)) >= k, F.min("s")).alias("cutoff")))
    lowest = F.lit(-float("inf"))
    asked = queries.select("query", F.posexplode("query_ids").alias("n", "q"))
    cutoffs = (asked.join(kth, "q", "left").groupBy("query")
               .agg(F.sort_array(F.collect_list(F.struct("n", F.coalesce(F.col("cutoff").cast("double"), lowest)
                                                         .alias("c")))).alias("c"))
               .select("query", F.col("c.c").alias("query_cutoffs")))
    bounded = stored(queries.hint("merge").join(cutoffs, "query"), "query-cutoffs")
    second = against_all_blocks(bounded).mapInArrow(lambda b: scored(b, True), kind)
    return (second.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("q").alias("query_id"), "rank", F.col("id").alias(key), F.col("s").alias("score")))
