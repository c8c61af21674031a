"""Exact nearest neighbours by inner product, for a set of query vectors against all vectors.

Components become whole numbers, so a vector is a sparse row of weighted terms
(its dimensions) and scores are exact. Queries and vectors are dealt into
blocks, and each pair of blocks is one group of work: the vectors' weights are
kept by term, every term of a query adds its weighted postings to a dense array
of scores, and the best of the array are selected without sorting it. The best
of all blocks are then merged for each query.

A group's memory depends on the block size alone. Every query is measured
against every vector, so work grows with the product of the two numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from agora.llm.storage import saved

_FOUND = pa.schema([(name, pa.int64()) for name in ("asked", "query_id", "row", "vec_id", "score")])


def _terms(weights: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every component that is not zero, in this order."""
    lists = weights.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lists)), lengths)
    terms = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = lists.flatten().to_numpy()
    used = values != 0
    return rows[used], terms[used], values[used]


def _postings(weights: pa.ChunkedArray) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Each term's vectors and their weights; a term that most vectors have is kept for all of them."""
    rows, terms, values = _terms(weights)
    order = np.argsort(terms, kind="stable")
    rows, terms, values = rows[order], terms[order], values[order]
    edges = np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
    postings: dict[int, tuple[np.ndarray | slice, np.ndarray]] = {}
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if 2 * (end - start) > len(weights):
            whole = np.zeros(len(weights), np.int64)
            whole[rows[start:end]] = values[start:end]
            postings[int(terms[start])] = slice(None), whole
        else:
            postings[int(terms[start])] = rows[start:end], values[start:end]
    return postings


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` greatest scores, best first, ties by place."""
    k = min(k, len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    places = np.flatnonzero(scores >= least)
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def nearest(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20, scale: int = 64, block: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``. ``is_query`` picks the rows that
    ask; each is compared with every row but itself. Ties go to the smaller id,
    and a query has fewer rows if there are fewer vectors. Scores are exact
    while they fit 64-bit integers.

    Rows with a null id or vector, or a null or non-finite component, take no
    part. Of vectors of unequal length, the shorter one counts as ending in
    zeros. Rows that repeat an id are rows of their own, as queries and as
    results.
    """
    parts = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = saved(
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                F.transform(parts, lambda x: F.floor(x * scale)).alias("weights"),
                F.coalesce(is_query, F.lit(False)).alias("asks")), "weighted-vectors")
    size = rows.agg(F.count("*").alias("held"), F.count_if("asks").alias("asking")).first()
    held, asking = (max(1, -(-count // block)) for count in (size.held, size.asking))

    def score(queries: pa.Table, block_rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(block_rows):
            return _FOUND.empty_table()
        block_rows = block_rows.sort_by([("id", "ascending"), ("row", "ascending")])
        postings = _postings(block_rows["weights"])
        places, terms, weights = _terms(queries["weights"])
        starts = np.searchsorted(places, np.arange(len(queries) + 1))
        chosen, values = [], []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            scores = np.zeros(len(block_rows), np.int64)
            for term, weight in zip(terms[start:end].tolist(), weights[start:end], strict=True):
                if term in postings:
                    having, posted = postings[term]
                    scores[having] += weight * posted
            # One more than asked for, since the query itself may be among them.
            chosen.append(_best(scores, k + 1))
            values.append(scores[chosen[-1]])
        asked = np.repeat(np.arange(len(queries)), len(chosen[0]))
        found = np.concatenate(chosen)
        return pa.Table.from_arrays(
            [queries["row"].take(asked), queries["id"].take(asked), block_rows["row"].take(found),
             block_rows["id"].take(found), pa.array(np.concatenate(values))], schema=_FOUND)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        cells = df.select("row", "id", "weights", F.pmod(F.xxhash64("row"), F.lit(own_blocks)).alias(own),
                          F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")).alias(other))
        return cells.repartition(min(held * asking, 10_000), "asking", "held").groupBy("asking", "held")

    found = dealt(rows.where("asks"), "asking", asking, "held", held).cogroup(
        dealt(rows, "held", held, "asking", asking)).applyInArrow(score, from_arrow_schema(_FOUND))
    best_first = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id", "row")
    return (found.where("asked != row").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
