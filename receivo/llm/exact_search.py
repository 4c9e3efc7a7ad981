"""Exact search for the largest inner products by a join over Voronoi cells.

An extra coordinate brings all vectors to one length, which turns the largest inner product into the
smallest distance.  Pivots cut the data into cells, and each cell into rings by distance to its
pivot; only the counts of the rings are gathered.  From them follows, for each group of queries, a
distance within which enough neighbours lie, and so which rings can hold any.  The data of
those rings alone is sent to the group and searched there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.vectors import BLOCK_QUERIES, BLOCK_ROWS, best, each_of, matrix, one_of, sample, solved

PIVOTS = 64
GROUPS = 32                  # groups of queries at most; larger ones are searched in blocks
RINGS = 32
SLACK = 1e-6                 # relative, covers rounding in the distances, never in the scores


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more coordinate, so that all are `length` long."""
    rest = np.maximum(length**2 - (vectors.astype(float)**2).sum(1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _pointed(vectors: np.ndarray, length: float) -> np.ndarray:
    """The queries stretched to `length`, with nothing in the extra coordinate."""
    own = np.sqrt((vectors.astype(float)**2).sum(1))
    return np.hstack([vectors * (length / np.maximum(own, 1e-300))[:, None], np.zeros((len(vectors), 1))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _needed_rings(between: np.ndarray, reach: np.ndarray, counts: np.ndarray, width: float, count: int,
                  slack: float) -> np.ndarray:
    """For each group, cell and ring: whether a ring may hold one of the `count` nearest of a query.

    `between` has the distances of group pivots and cell pivots, `reach` the largest distance of a
    query to its group's pivot, and counts[cell, ring] the vectors between ring and ring + 1 widths
    from the cell's pivot.
    """
    inner, outer = np.arange(RINGS) * width, (np.arange(RINGS) + 1) * width
    needed = np.zeros((len(between), *counts.shape), bool)
    for g, far in enumerate(between):
        at_most = (far[:, None] + reach[g] + outer).ravel()
        order = np.argsort(at_most)
        enough = np.searchsorted(np.cumsum(counts.ravel()[order]), count)
        bound = at_most[order[enough]] if enough < len(order) else np.inf
        at_least = np.maximum(far[:, None] - reach[g] - outer, inner - far[:, None] - reach[g])
        needed[g] = at_least <= bound + slack
    return needed


def _products(queries: pd.DataFrame, data: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's `count` largest products within one block."""
    size = max(queries["vector"].map(len).max(), data["vector"].map(len).max())
    a, b = matrix(queries["vector"], size, np.int64), matrix(data["vector"], size, np.int64)
    # The largest value that any sum on the way to a product can have.
    most = size * abs(a.astype(float)).max(axis=1)[:, None] * abs(b.astype(float)).max(axis=1)
    scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most.max() < 2**53 else a @ b.T
    for i, j in np.argwhere(most >= 2**62).tolist():
        product = sum(x * y for x, y in zip(a[i].tolist(), b[j].tolist()))
        scores[i, j] = min(max(product, -2**63 + 1), 2**63 - 1)
    query_ids, ids = queries["vec_id"].to_numpy(), data["vec_id"].to_numpy()
    other = query_ids[:, None] != ids
    if len(ids) > count + 1:
        ranked = np.where(other, scores, np.iinfo(np.int64).min)
        other &= scores >= np.partition(ranked, -count, axis=1)[:, -count][:, None]
    row, column = np.nonzero(other)
    found = pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": scores[row, column]})
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(count)


def largest_products(queries: DataFrame, data: DataFrame, count: int) -> DataFrame:
    """The `count` vectors with the largest inner product for each query.

    Both tables have vec_id and vector, an array of whole numbers.  Returns query_id, rank, vec_id
    and score; ties go to the smaller vec_id.  Rows with the query's own vec_id are no candidates.
    Null and empty vectors, and those with a null, take no part.  Shorter vectors count as filled
    up with zeros.  A product that doesn't fit 64 bits counts as the nearest number that does.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = F.coalesce(F.size("vector") > 0, F.lit(False)) & length.isNotNull()
    queries, data = (t.select("vec_id", "vector").filter(usable) for t in (queries, data))
    rows, longest, size = data.agg(F.count("*"), F.max(length), F.max(F.size("vector"))).first()
    asked, size_asked = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = "query_id long, vec_id long, score long"
    if not rows or not asked:
        return best(data.sparkSession.createDataFrame([], schema), count, largest=True)
    size, longest = max(size, size_asked), longest or 1.0

    pivots = _lifted(matrix(sample(data, PIVOTS)["vector"], size), longest)
    groups = min(GROUPS, -(-asked // BLOCK_QUERIES))
    centres = _pointed(matrix(sample(queries, groups)["vector"], size), longest)
    width = 2.001 * longest / RINGS

    @F.pandas_udf("cell int, ring int")
    def cell_of(vectors: pd.Series) -> pd.DataFrame:
        far = _distances(_lifted(matrix(vectors, size), longest), pivots)
        return pd.DataFrame({"cell": far.argmin(1), "ring": np.minimum(far.min(1) // width, RINGS - 1)}).astype("int32")

    @F.pandas_udf("group int, far double")
    def group_of(vectors: pd.Series) -> pd.DataFrame:
        far = _distances(_pointed(matrix(vectors, size), longest), centres)
        return pd.DataFrame({"group": far.argmin(1).astype("int32"), "far": far.min(1)})

    placed = data.withColumn("at", cell_of("vector")).select("vec_id", "vector", "at.*")
    grouped = queries.withColumn("at", group_of("vector")).select("vec_id", "vector", "at.*")
    counts = np.zeros((len(pivots), RINGS), np.int64)
    for r in placed.groupBy("cell", "ring").agg(F.count("*").alias("n")).collect():
        counts[r.cell, r.ring] = r.n
    reach, blocks = np.zeros(len(centres)), np.zeros(len(centres), int)
    for r in grouped.groupBy("group").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect():
        reach[r.group], blocks[r.group] = r.far, -(-r.n // BLOCK_QUERIES)
    # One more than asked for, since a query may be among the data itself.
    needed = _needed_rings(_distances(centres, pivots), reach, counts, width, count + 1, SLACK * longest)

    # Each group cuts what it needs into slabs of its own, so its queries are copied to those alone.
    slabs = [max(1, -(-int(counts[rings].sum()) // BLOCK_ROWS)) for rings in needed]
    spark = data.sparkSession
    routes = spark.createDataFrame(
        [(int(cell), int(ring), [(int(g), int(blocks[g]), slabs[g]) for g in np.flatnonzero(needed[:, cell, ring]) if blocks[g]])
         for cell, ring in zip(*np.nonzero(counts))],
        "cell int, ring int, targets array<struct<group:int,blocks:int,slabs:int>>")
    columns = ["group", "block", "slab"]
    sent = (placed.join(F.broadcast(routes), ["cell", "ring"])
            .select("vec_id", "vector", F.explode("targets").alias("target")).select("vec_id", "vector", "target.*")
            .withColumn("block", each_of("blocks")).withColumn("slab", one_of("slabs")).select("vec_id", "vector", *columns))
    in_group = spark.createDataFrame([(g, int(b), s) for g, (b, s) in enumerate(zip(blocks, slabs))],
                                     "group int, blocks int, slabs int")
    asked_for = (grouped.join(F.broadcast(in_group), "group").withColumn("block", one_of("blocks"))
                 .withColumn("slab", each_of("slabs")).select("vec_id", "vector", *columns))
    found = solved(asked_for, sent, columns, lambda q, d: _products(q, d, count), schema)
    return best(found, count, largest=True)
