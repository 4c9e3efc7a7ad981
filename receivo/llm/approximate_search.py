"""Approximate nearest neighbours through a few random projections.

Projected on normally distributed directions, a squared distance becomes the true one times a
chi-square variable.  Vectors are indexed by a kd-tree over the projections.  A query takes them in order of
projected distance, measures the true one, and stops as soon as the test says that a vector
nearer than its current results would almost surely have turned up.

The upper levels of the tree are cut on a sample and deal the vectors out to tasks; the lower ones
are built where a part is searched.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.vectors import BLOCK_QUERIES, BLOCK_ROWS, best, each_of, is_finite, matrix, one_of, sample, solved
from receivo.session import stored

PROJECTIONS = 8              # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.97
SAMPLE_ROWS = 4096           # fits the upper tree and gives each query its first bound
MAX_CELLS = 256
LEAF_ROWS = 64
LEAVES_AT_ONCE = 8


def chi_square(x: np.ndarray | float) -> np.ndarray | float:
    """Probability that a chi-square variable with PROJECTIONS degrees of freedom is at most x."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(PROJECTIONS // 2))


def _limit() -> float:
    """The ratio of squared distances at which the test stops a search."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < CONFIDENCE else (low, middle)
    return high


STOP_RATIO = _limit()


def _leaves(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Row numbers of a kd-tree's leaves: halves by the widest coordinate down to `rows` each."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        at = todo.pop()
        if len(at) <= rows:
            leaves.append(at)
            continue
        widest = np.ptp(points[at], axis=0).argmax()
        order = np.argpartition(points[at, widest], len(at) // 2)
        todo += [at[order[len(at) // 2:]], at[order[:len(at) // 2]]]
    return leaves


def _box_squares(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    out = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        x = points[:, i:i + 1]
        out += np.maximum(np.maximum(low[:, i] - x, x - high[:, i]), 0)**2
    return out


def _search(queries: pd.DataFrame, data: pd.DataFrame, directions: np.ndarray, count: int) -> pd.DataFrame:
    """Search one part of the data: its own kd-tree, and for each query leaves by projected distance."""
    size = len(directions)
    vectors, ids = matrix(data["vector"], size), data["vec_id"].to_numpy()
    asked, query_ids = matrix(queries["vector"], size), queries["vec_id"].to_numpy()
    points = vectors @ directions
    leaves = _leaves(points, LEAF_ROWS)
    low = np.array([points[leaf].min(0) for leaf in leaves])
    high = np.array([points[leaf].max(0) for leaf in leaves])
    found = []
    for query, own, bound, squares in zip(asked, query_ids, queries["bound"].to_numpy(),
                                          _box_squares(asked @ directions, low, high)):
        order = np.argsort(squares)
        near, scores = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), LEAVES_AT_ONCE):
            if squares[order[at]] > STOP_RATIO * bound**2:
                break
            rows = np.concatenate([leaves[i] for i in order[at:at + LEAVES_AT_ONCE]])
            rows = rows[ids[rows] != own]
            near = np.append(near, rows)
            scores = np.append(scores, np.sqrt(((vectors[rows] - query)**2).sum(1)))
            first = np.lexsort((ids[near], scores))[:count]
            near, scores = near[first], scores[first]
            if len(near) == count:
                bound = min(bound, scores[-1])
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near], "score": scores}))
    return pd.concat(found)


def nearest(queries: DataFrame, data: DataFrame, count: int, seed: int = 3) -> DataFrame:
    """About the `count` nearest vectors of each query by Euclidean distance.

    Both tables have vec_id and vector.  Returns query_id, rank, vec_id and score, the exact distance;
    ties go to the smaller vec_id.  Rows with the query's own vec_id are no candidates.  Vectors that
    are null, empty, all zero or hold anything but finite numbers take no part; shorter ones count as
    filled up with zeros.  Where fewer than `count` others exist, all are found.
    """
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    queries, data = (t.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).filter(usable)
                     for t in (queries, data))
    rows, size = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, size_asked = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = "query_id long, vec_id long, score double"
    if not rows or not asked:
        return best(data.sparkSession.createDataFrame([], schema), count, largest=False)
    size = max(size, size_asked)
    directions = np.random.default_rng(seed).normal(size=(size, PROJECTIONS))
    known = sample(data, SAMPLE_ROWS)
    known_vectors, known_ids = matrix(known["vector"], size), known["vec_id"].to_numpy()
    cells = min(MAX_CELLS, -(-rows // BLOCK_ROWS))
    centres = np.array([(known_vectors[leaf] @ directions).mean(0)
                        for leaf in _leaves(known_vectors @ directions, -(-len(known) // cells))])

    @F.pandas_udf("cell int, point array<double>")
    def cell_of(vectors: pd.Series) -> pd.DataFrame:
        points = matrix(vectors, size) @ directions
        far = (centres**2).sum(1) - 2 * points @ centres.T
        return pd.DataFrame({"cell": far.argmin(1).astype("int32"), "point": list(points)})

    placed = data.withColumn("at", cell_of("vector")).select("vec_id", "vector", "at.*")
    edges = [f(F.col("point")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max))
             for i in range(PROJECTIONS)]
    boxes = placed.groupBy("cell").agg(F.count("*").alias("n"), *edges).toPandas()
    low, high = (boxes[[f"{name}{i}" for i in range(PROJECTIONS)]].to_numpy() for name in ("low", "high"))
    numbers, parts = boxes["cell"].to_numpy(), -(-boxes["n"].to_numpy() // BLOCK_ROWS)

    @F.pandas_udf("bound double, cells array<int>")
    def route(own: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        """A first bound from the sample, and every cell that the test doesn't rule out."""
        asked_ = matrix(vectors, size)
        bounds, targets = [], []
        for query, id_, squares in zip(asked_, own, _box_squares(asked_ @ directions, low, high)):
            scores = np.sqrt(((known_vectors[known_ids != id_] - query)**2).sum(1))
            bound = np.partition(scores, count - 1)[count - 1] if len(scores) >= count else np.inf
            bounds.append(bound)
            targets.append(numbers[squares <= STOP_RATIO * bound**2])
        return pd.DataFrame({"bound": bounds, "cells": targets})

    routed = stored(queries.withColumn("to", route("vec_id", "vector")).select("vec_id", "vector", "to.*"), "search-routes")
    visits = routed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).collect()
    # Vectors are copied only for the queries that visit their cell.
    blocks = {r.cell: -(-r.n // BLOCK_QUERIES) for r in visits}
    layout = F.broadcast(data.sparkSession.createDataFrame(
        [(int(c), int(p), blocks[c]) for c, p in zip(numbers, parts) if c in blocks], "cell int, parts int, blocks int"))

    columns = ["cell", "part", "block"]
    sent = (placed.join(layout, "cell").withColumn("part", one_of("parts")).withColumn("block", each_of("blocks"))
            .select("vec_id", "vector", *columns))
    asked_for = (routed.withColumn("cell", F.explode("cells")).join(layout, "cell")
                 .withColumn("part", each_of("parts")).withColumn("block", one_of("blocks"))
                 .select("vec_id", "vector", "bound", *columns))
    found = solved(asked_for, sent, columns, lambda q, d: _search(q, d, directions, count), schema)
    return best(found, count, largest=False)
