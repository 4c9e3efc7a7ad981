"""Groups of documents with similar word shingles, from families of sets that may be similar.

An operator finds candidate links between shingle sets in its own way.  Sets joined by them, directly
or through others, are a family.  Here families are compared on full sets, by a function of the
operator, and every document gets the first one of its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.llm.bitmaps import id_bitmap
from receivo.operators.components import components
from receivo.llm.hashing import mix, text_chunks, words
from receivo.session import stored

SHINGLE_WORDS = 5
GROUP_SETS = 2_000           # sets compared in one task
HUBS = 32
SALTS = 64


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, sorted within each row, and the bounds of the rows."""
    found = words(column)
    lengths = np.diff(found.bounds)
    hashes, rows = found.ngrams(SHINGLE_WORDS)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    if len(short):
        whole = [mix(np.array([sum(int(h) * pow(31, i + 1) for i, h in enumerate(
            found.hash[found.bounds[r]:found.bounds[r + 1]])) % 2**64], dtype=np.uint64))[0] for r in short]
        hashes, rows = np.append(hashes, np.array(whole, np.uint64)), np.append(rows, short)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    if len(hashes):
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])
        hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(column) + 1))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each row's set; 0 for an empty one."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    ids = np.zeros(len(sizes), np.uint64)
    if len(full):
        ids[full] = mix(np.add.reduceat(mix(hashes + np.uint64(77)), bounds[:-1][full]) + sizes[full].astype(np.uint64))
    return ids


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, text_id (a hash of the text) and text of each row."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")


def distinct_sets(signed: DataFrame, *extra: Column) -> DataFrame:
    """One row for each non-empty set of `signed`: set_id, first and `extra`.

    `first` is the smallest (doc_id, text_id) that has the set; rows without a doc_id come last.
    """
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    return stored(signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min(first).alias("first"), *extra),
                  "shingle-classes")


def _groups(members: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Groups among stored members of families (family, set_id, shingles, ...), on full sets: node, root.

    A family over GROUP_SETS is cut into parts that share some hubs, and each part is a task's work
    of its own.  Its sets that don't end up in its largest component are then compared with every
    part, so no link is missed.
    """
    # Only large families are looked up, and the members of each are spread over SALTS partitions.
    sizes = members.groupBy("family").agg(F.count("*").alias("n")).filter(F.col("n") > GROUP_SETS)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    members = (members.withColumn("salt", F.pmod(F.xxhash64("set_id", F.lit(3)), F.lit(SALTS)).cast("int"))
               .join(sizes.withColumn("salt", salts), ["family", "salt"], "left").drop("salt")
               .withColumn("parts", F.coalesce(F.ceil(F.col("n") / GROUP_SETS), F.lit(1)).cast("int"))
               .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")))

    def compared(rows: DataFrame, *key: str) -> DataFrame:
        spread = rows.repartition("family", *key)      # or all parts of a family would share a partition
        return stored(spread.groupBy("family", *key).applyInPandas(compare, "a long, b long"), "family-links")

    is_hub = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("n")) < HUBS
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    shared = F.when(is_hub & (F.col("parts") > 1), every_part).otherwise(F.array("part"))
    links = compared(members.withColumn("part", F.explode(shared)), "part")
    large = members.filter("parts > 1")
    groups = links.union(links.select("b", "b").distinct()).toDF("node", "root")
    if large.isEmpty():
        return groups

    in_large = large.select(F.col("set_id").alias("node"))
    found = components(groups.join(in_large, "node", "left_semi"))
    placed = (large.select("family", "set_id").join(found, large.set_id == found.node, "left")
              .select("family", "set_id", F.coalesce("root", "set_id").alias("root")))
    main = (placed.groupBy("family", "root").agg(F.count("*").alias("n"))
            .groupBy("family").agg(F.max(F.struct("n", "root")).root.alias("main")))
    apart = stored(placed.join(main, "family").filter("root != main").select("family", "set_id"), "family-apart")
    blocks = apart.groupBy("family").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("blocks"))
    large = large.join(blocks, "family")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    alone = large.join(apart, ["family", "set_id"], "left_semi").withColumn(
        "block", F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("blocks")).cast("int"))
    pairs = large.withColumn("block", every_block).unionByName(alone.withColumn("part", F.explode(every_part)))
    more = compared(pairs, "part", "block").toDF("node", "root")
    return groups.join(in_large, "node", "left_anti").union(components(found.union(more)))


def _shingles_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of at least those texts whose (doc_id, text_id) are `wanted`: doc_id, text_id, shingles.

    A bitmap leaves out most others, so that only few texts are shuffled for the join that follows.
    """
    row_id = F.xxhash64("doc_id", "text_id").alias("id")
    may_be_wanted = texts.sparkSession.sparkContext.broadcast(id_bitmap(wanted.select(row_id)))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = may_be_wanted.value.holds(batch["id"].to_numpy().view(np.uint64))
            for part in text_chunks([batch.filter(pa.array(chosen))]):
                hashes, bounds = shingle_sets(part["text"])
                cells = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_id"], cells], ["doc_id", "text_id", "shingles"])
    return texts.select(row_id, "doc_id", "text_id", "text").mapInArrow(
        shingles, "doc_id long, text_id long, shingles binary")


def group_documents(texts: DataFrame, signed: DataFrame, classes: DataFrame, candidates: DataFrame,
                    compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """The group of each row of `signed`: doc_id, text_id, n_shingles and first.

    `texts` has all documents (see `identified`), `signed` their set_id and n_shingles, `classes` the
    distinct sets, and `candidates` pairs of set ids that join all sets that may be linked.
    `compare` gets sets with their shingles and the other columns of `classes`, and returns each
    linked set with the smallest set_id of its group: a, b.
    """
    families = components(candidates)
    places = stored(classes.join(families, classes.set_id == families.node).withColumnRenamed("root", "family")
                    .drop("node"), "family-places")
    found = _shingles_of(texts, places.select("first.doc_id", "first.text_id"))
    same = found.doc_id.eqNullSafe(places["first.doc_id"]) & (found.text_id == places["first.text_id"])
    members = stored(places.join(found, same).dropDuplicates(["set_id"]).drop("first", "doc_id", "text_id"),
                     "family-members")
    groups = _groups(members, compare)
    firsts = classes.join(groups, classes.set_id == groups.node).groupBy("root").agg(F.min("first").alias("group_first"))
    linked = groups.join(firsts, "root").select(F.col("node").alias("set_id"), "group_first")
    named = classes.select("set_id", "first").join(linked, "set_id", "left").select(
        "set_id", F.coalesce("group_first", "first").dropFields("unnamed").alias("first"))
    return signed.join(named, "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("first", F.struct("doc_id", "text_id")).alias("first"))
