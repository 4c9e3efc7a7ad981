"""Near duplicates by b-bit MinHash.

Texts are sets of five-word shingles.  Minima of the set under many hash functions form bands;
sets that agree in a whole band are candidates.  One bit of each minimum is kept, and the number
of equal bits, corrected for chance agreement, estimates the similarity of two candidates.  Only
those that come near the threshold are compared on their full sets.

Equal sets are one class from the start, so copies are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.llm.families import distinct_sets, group_documents, identified, set_ids, shingle_sets
from receivo.llm.hashing import mix, seeds, text_chunks
from receivo.session import stored

LINK_PERCENT = 75
ROWS = 5                     # minima in a band
BANDS = 51                   # a pair at the threshold misses all bands once in a million
MARGIN = 5.0                 # standard errors that an estimate may lie below the threshold

_FLIP = (seeds(ROWS * BANDS, 11) >> np.uint64(32)).astype(np.uint32)
_FACTOR = (seeds(ROWS * BANDS, 12) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        hashes, bounds = shingle_sets(batch["text"])
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        set_id = set_ids(hashes, bounds)
        bands = np.zeros((len(sizes), BANDS), np.uint64)
        bits = np.zeros((len(sizes), -(-ROWS * BANDS // 64) * 64), bool)      # filled up to whole words
        if len(full):
            starts = bounds[:-1][full]
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k, (flip, factor) in enumerate(zip(_FLIP, _FACTOR)):
                least = np.minimum.reduceat((short ^ flip) * factor, starts)
                bits[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
                bands[full, k // ROWS] = mix(bands[full, k // ROWS] + least + np.uint64(k + 1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS),
                                         pa.array(bands.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_id"], pa.array(sizes.astype(np.int64)), pa.array(set_id.view(np.int64)),
             lists, pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary())],
            ["doc_id", "text_id", "n_shingles", "set_id", "bands", "bits"])


def estimate(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others: equal bits, less those equal by chance."""
    size = ROWS * BANDS
    unequal = np.bitwise_count(bits ^ others).sum(axis=-1)
    return 1 - 2 * unequal / size


def _least_estimate() -> float:
    similar = LINK_PERCENT / 100
    equal = (1 + similar) / 2
    return similar - MARGIN * 2 * (equal * (1 - equal) / (ROWS * BANDS)) ** 0.5


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    """Each linked set of a group and the smallest set_id it is linked with, directly or through others: a, b.

    A search from each set reaches the sets not yet reached, so a group of n sets gives fewer
    than n links, and sets that belong together already are never compared.
    """
    group = group.drop_duplicates("set_id")
    ids = group["set_id"].to_numpy()
    sizes = group["shingles"].map(len).to_numpy() // 8
    _, codes = np.unique(np.frombuffer(b"".join(group["shingles"]), np.uint64), return_inverse=True)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    bits = np.array([np.frombuffer(b, np.uint64) for b in group["bits"]])
    mine = np.zeros(len(codes) + 1, bool)
    left, least, found = np.arange(len(ids)), _least_estimate(), []
    while len(left):
        queue, together, left = [left[0]], [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.flatnonzero((estimate(bits[at], bits[left]) >= least) & (
                100 * np.minimum(sizes[at], sizes[left]) >= LINK_PERCENT * np.maximum(sizes[at], sizes[left])))
            if not len(near):
                continue
            others = left[near]
            mine[sets[at]] = True
            common = np.add.reduceat(mine[np.concatenate([sets[i] for i in others])].astype(np.int64),
                                     np.cumsum(sizes[others]) - sizes[others])
            mine[sets[at]] = False
            reached = 100 * common >= LINK_PERCENT * (sizes[at] + sizes[others] - common)
            queue += list(others[reached])
            together += list(others[reached])
            left = np.delete(left, near[reached])
        root = ids[together].min()
        found += [(i, root) for i in ids[together] if i != root]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents that are linked, directly or through others, by similar texts.

    Two texts are linked if their sets share at least LINK_PERCENT of all their shingles.  A text
    of fewer than five words is one shingle; null and blank texts have none and are linked with
    nothing, not even each other.

    `docs` has doc_id and text.  Returns a row for each of its rows: doc_id, text_id (a hash of
    the text), n_shingles and first, the smallest (doc_id, text_id) of the group, in which rows
    without a doc_id come last.
    """
    texts = identified(docs)
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, text_id long, n_shingles long, set_id long, "
                                                  "bands array<long>, bits binary"), "near-signatures")
    classes = distinct_sets(signed, F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other"))
              .filter("hub < other").select("band", "hub"))
    candidates = banded.join(shared, "band").filter("set_id != hub").select("set_id", "hub").distinct()
    return group_documents(texts, signed, classes.drop("bands"), candidates, _linked)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    One without a doc_id stays if no other of its group has one.  Of rows that repeat both doc_id
    and text, one stays.  All columns are kept.
    """
    groups = find_near_duplicates(docs)
    key = ["_unnamed", "_id", "_text_id"]

    def keyed(rows: DataFrame, text_id: Column) -> DataFrame:
        return rows.withColumns({"_unnamed": F.col("doc_id").isNull(), "_text_id": text_id,
                                 "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0))})

    kept = keyed(groups.filter(F.col("first").eqNullSafe(F.struct("doc_id", "text_id"))), F.col("text_id"))
    # Repeated rows lie together after the join, so the texts are shuffled only once.
    chosen = keyed(docs, F.xxhash64("text")).join(kept.select(*key).distinct(), key, "left_semi")
    return chosen.dropDuplicates([*key, "doc_id", "text"]).select(*docs.columns)
