"""What the vector searches share: reading vectors, dealing work out in blocks and merging results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 1024
BLOCK_ROWS = 8192


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pd.Series, dimensions: int, kind: type = np.float64) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), dimensions), dtype=kind)
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def sample(rows: DataFrame, size: int) -> pd.DataFrame:
    """At most `size` rows, picked by a hash of vec_id, on the driver."""
    return rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toPandas()


def one_of(number: str) -> Column:
    """One of as many blocks as the column `number` says, by a hash of vec_id."""
    return F.pmod(F.xxhash64("vec_id"), F.col(number)).cast("int")


def each_of(number: str) -> Column:
    """A row for each of as many blocks as the column `number` says, which is 1 or more."""
    return F.explode(F.sequence(F.lit(0), F.col(number) - 1))


def best(found: DataFrame, count: int, largest: bool) -> DataFrame:
    """Each query's `count` best rows of (query_id, vec_id, score), ranked; ties go to the smaller vec_id."""
    order = F.desc("score") if largest else F.asc("score")
    ranked = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def solved(queries: DataFrame, data: DataFrame, keys: list[str], solve: Callable, schema: str) -> DataFrame:
    """Apply solve(queries, data) to the rows that share `keys`; groups lacking either side give nothing."""
    def both(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})
        return solve(left, right)
    queries = queries.toDF(*queries.columns)     # new column identities: both sides may stem from one table
    return queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(both, schema)
