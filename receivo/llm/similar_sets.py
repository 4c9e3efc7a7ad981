"""Similarity join of documents by signature trees.

Texts are sets of five-word shingles; two are linked if they share LINK_PERCENT of all their
shingles.  No link is missed:

* Sets that similar share at least one of their first shingles, in any order that is the same for
  all sets, if each takes a little over the share in which it may differ.  The order puts rare
  shingles first, as told by a table of fixed size.  So a set with enough text of its own meets no
  other, and a passage that many documents quote brings them together only where there's little else.
* Sets that meet, directly or through others, form a family.  Its sets are the leaves of a tree.
  Each node holds the bits of all shingles below it and the range of sizes.  Two nodes that could
  not share enough even if one set had all those bits are left out with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.families import distinct_sets, group_documents, identified, set_ids, shingle_sets
from receivo.llm.hashing import text_chunks
from receivo.session import stored

LINK_PERCENT = 80
FANOUT = 8
TABLE_BITS = 24                  # at most 2 ** 24 cells of one byte
MARKS_PER_CELL = 4               # as a power of two: 16 marks of one bit beside each cell
CELLS_PER_SHINGLE = 4
SEGMENT_SHINGLES = 2_000_000
FLUSH_ENTRIES = 4_000_000
NOT_COUNTED = 255


@dataclass
class Rarity:
    """In how many texts shingles occur, as powers of two: one cell for all that begin with the same bits.

    A cell holds the level of its most frequent shingle.  Finer marks of one bit say where any
    shingle occurs more than once, so those of a single text are still known, at level 0, when every
    cell is in use.  Only shingles that begin with a 0 bit are counted, which is enough to put rare ones first.
    """

    cells: np.ndarray
    marks: np.ndarray
    bits: int

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        counted = hashes >> np.uint64(63) == 0
        at = (hashes << np.uint64(1)) >> np.uint64(64 - self.bits)
        mark = (hashes << np.uint64(1)) >> np.uint64(64 - self.bits - MARKS_PER_CELL)
        repeated = (self.marks[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
        return np.where(counted, self.cells[at] * repeated, np.uint8(NOT_COUNTED))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        hashes, bounds = shingle_sets(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_id"], pa.array(np.diff(bounds)), pa.array(set_ids(hashes, bounds).view(np.int64))],
            ["doc_id", "text_id", "n_shingles", "set_id"])


def count_shingles(texts: DataFrame, shingles: int) -> Rarity:
    """Count the shingles of all texts, `shingles` in total, into a table of bounded size.

    Tasks exchange packed blocks of distinct shingles for each segment of the table, so a very
    frequent one is a single entry of each block.
    """
    bits = int(np.clip(np.ceil(np.log2(CELLS_PER_SHINGLE * shingles + 1)), 16, TABLE_BITS))
    segment_bits = int(np.clip(np.ceil(np.log2(shingles / SEGMENT_SHINGLES + 1)), 0, 16))

    def packed(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        # Without its first bit, a hash is a segment and 32 bits within it.
        segment = (keys << np.uint64(1)) >> np.uint64(63 - segment_bits) >> np.uint64(1)
        inside = ((keys << np.uint64(1 + segment_bits)) >> np.uint64(32)).astype("<u4")
        counts = np.minimum(counts, 255).astype(np.uint8)
        filled, first = np.unique(segment, return_index=True)
        first = np.append(first, len(keys))
        cells = [pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()) for x in (inside, counts)]
        return pa.RecordBatch.from_arrays([pa.array(filled.view(np.int64)), *cells], ["segment", "shingles", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in text_chunks(batches):
            hashes, _ = shingle_sets(batch["text"])
            waiting.append(hashes[hashes >> np.uint64(63) == 0])
            size += len(waiting[-1])
            if size > FLUSH_ENTRIES:
                yield packed(*np.unique(np.concatenate(waiting), return_counts=True))
                waiting, size = [], 0
        if size:
            yield packed(*np.unique(np.concatenate(waiting), return_counts=True))

    def levels(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(x, "<u4") for x in group["shingles"]])
        counts = np.concatenate([np.frombuffer(x, np.uint8) for x in group["counts"]]).astype(np.int64)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        level = np.frexp(np.add.reduceat(counts, first) - 1.0)[1].astype(np.uint8)
        cells = np.zeros(1 << (bits - segment_bits), np.uint8)
        np.maximum.at(cells, keys[first] >> np.uint32(32 - bits + segment_bits), level)
        marks = np.zeros(len(cells) << MARKS_PER_CELL, bool)
        marks[keys[first][level > 0] >> np.uint32(32 - bits - MARKS_PER_CELL + segment_bits)] = True
        return pd.DataFrame({"segment": group["segment"][:1], "cells": [cells.tobytes()],
                             "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    blocks = texts.select("text").mapInArrow(count, "segment long, shingles binary, counts binary")
    cells, marks = np.zeros(1 << bits, np.uint8), np.zeros(1 << (bits + MARKS_PER_CELL - 3), np.uint8)
    for row in blocks.groupBy("segment").applyInPandas(
            levels, "segment long, cells binary, marks binary").toLocalIterator():
        for table, part in (cells, row.cells), (marks, row.marks):
            table[row.segment * len(part):(row.segment + 1) * len(part)] = np.frombuffer(part, np.uint8)
    return Rarity(cells, marks, bits)


def _candidates(texts: DataFrame, rarity: Rarity) -> DataFrame:
    """Pairs of sets that join all sets with a shingle in common among their rarest ones: set_id, hub."""
    table = texts.sparkSession.sparkContext.broadcast(rarity)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            hashes, bounds = shingle_sets(batch["text"])
            sizes = np.diff(bounds)
            ids = set_ids(hashes, bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)
            level = table.value.levels(hashes)
            order = np.lexsort((hashes, level, row))
            place = np.arange(len(hashes)) - bounds[:-1][row]
            # Linked sets share LINK_PERCENT of the larger one at least, so each may lack the rest of its own.
            taken = place <= (sizes - -(-LINK_PERCENT * sizes // 100))[row]
            at = order[taken]
            at = at[level[at] > 0]                     # no other text has the others
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (hashes[at], ids[row[at]])],
                                             ["shingle", "set_id"])

    keys = stored(texts.select("text").mapInArrow(rarest, "shingle long, set_id long"), "rare-shingles")
    table.destroy()                                    # the driver and all tasks are done with it
    shared = (keys.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other"))
              .filter("hub < other").select("shingle", "hub"))
    return keys.join(shared, "shingle").filter("set_id != hub").select("set_id", "hub").distinct()


@dataclass
class Level:
    """The nodes of one level of a signature tree, in order."""

    bits: np.ndarray             # of all shingles below each node
    least: np.ndarray            # sizes of the smallest and the largest set
    most: np.ndarray
    spare: np.ndarray            # the most shingles of one set that share their bit with another one

    def parents(self) -> Level:
        first = np.arange(0, len(self.least), FANOUT)
        return Level(np.bitwise_or.reduceat(self.bits, first), np.minimum.reduceat(self.least, first),
                     np.maximum.reduceat(self.most, first), np.maximum.reduceat(self.spare, first))

    def may_link(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether any set below each of `some` nodes can be linked with one below each of `others`."""
        least, most = self.least[some][:, None] + self.least[others], np.minimum(self.most[some][:, None], self.most[others])
        fits = 100 * most >= LINK_PERCENT * np.maximum(self.least[some][:, None], self.least[others])
        bits = np.bitwise_count(self.bits[some][:, None] & self.bits[others]).sum(axis=-1, dtype=np.int64)
        shared = np.minimum(bits + np.minimum(self.spare[some][:, None], self.spare[others]), most)
        return fits & ((100 + LINK_PERCENT) * shared >= LINK_PERCENT * least)


class SignatureTree:
    """A tree over sets of hashes that finds which of them are linked, directly or through others."""

    def __init__(self, sets: list[np.ndarray]):
        """`sets` are sorted.  Those of like size and with the same smallest hash become neighbours."""
        sizes = np.array([len(s) for s in sets], np.int64)
        self.order = np.lexsort(([s[0] for s in sets], np.floor(np.log(sizes) / np.log(100 / LINK_PERCENT))))
        self.sets = [sets[i] for i in self.order]
        sizes = sizes[self.order]
        width = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(sizes))), 8, 15))
        bits = np.zeros((len(sets), width), bool)
        bits[np.repeat(np.arange(len(sets)), sizes), np.concatenate(self.sets) % np.uint64(width)] = True
        spare = sizes - bits.sum(axis=1)
        self.levels = [Level(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, spare)]
        while len(self.levels[-1].least) > 1:
            self.levels.append(self.levels[-1].parents())
        self.group = np.arange(len(sets))

    def groups(self) -> np.ndarray:
        """A number for each set, equal for all sets of a group, in the order given."""
        self._meet(len(self.levels) - 1, 0, 0)
        out = np.empty_like(self.group)
        out[self.order] = self.group
        return out

    def _is_joined(self, level: int, a: int, b: int) -> bool:
        size = FANOUT ** level
        first = self.group[a * size]
        return bool((self.group[a * size:(a + 1) * size] == first).all() and
                    (self.group[b * size:(b + 1) * size] == first).all())

    def _meet(self, level: int, a: int, b: int) -> None:
        """Link the sets below two nodes of a level, or those below one node with each other."""
        if level == 0:
            if self.group[a] != self.group[b] and self._is_linked(self.sets[a], self.sets[b]):
                self.group[self.group == self.group[b]] = self.group[a]
            return
        below = self.levels[level - 1]
        some, others = (np.arange(n * FANOUT, min((n + 1) * FANOUT, len(below.least))) for n in (a, b))
        pairs = np.argwhere(below.may_link(some, others))
        if a == b:
            # Groups that form within each node first save comparing most of their sets later.
            pairs = sorted((i, j) for i, j in pairs.tolist() if i < j)
            if level > 1:
                for node in some:
                    self._meet(level - 1, node, node)
        for i, j in pairs:
            if not self._is_joined(level - 1, some[i], others[j]):
                self._meet(level - 1, some[i], others[j])

    @staticmethod
    def _is_linked(a: np.ndarray, b: np.ndarray) -> bool:
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= LINK_PERCENT * (len(both) - shared)


def _linked(family: pd.DataFrame) -> pd.DataFrame:
    """Each linked set of a family and the smallest set_id of its group: a, b."""
    family = family.drop_duplicates("set_id")
    ids = family["set_id"].to_numpy()
    group = SignatureTree([np.frombuffer(s, np.uint64) for s in family["shingles"]]).groups()
    root = pd.Series(ids).groupby(group).transform("min").to_numpy()
    return pd.DataFrame({"a": ids[ids != root], "b": root[ids != root]})


def join_similar(docs: DataFrame) -> DataFrame:
    """Group the documents that are linked, directly or through others.

    A text of fewer than five words is one shingle; null and blank texts have none and are linked
    with nothing, not even each other.  Repeated rows are in the same group.  `docs` has doc_id and
    text; other columns are ignored.  Returns a row for each of its rows: doc_id, text_id (a hash
    of the text), n_shingles and first, the smallest (doc_id, text_id) of the group, in which rows
    without a doc_id come last.
    """
    texts = identified(docs)
    signed = stored(texts.mapInArrow(_signed, "doc_id long, text_id long, n_shingles long, set_id long"), "similar-sets")
    shingles = signed.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = _candidates(texts, count_shingles(texts, shingles))
    return group_documents(texts, signed, distinct_sets(signed), candidates, _linked)
