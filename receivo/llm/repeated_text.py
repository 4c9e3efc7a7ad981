"""Removing long repeated strings by a distributed sort of suffixes.

Sorted suffixes bring repeated strings together.  Sorting the suffix of every byte would send the
corpus many times over, so a suffix stands for a stretch of strings: each 200-byte string is
represented by the place in it whose 100-byte gram has the least hash.  Equal strings share that
place, so their suffixes start alike and meet in the sort.

Tasks sort their suffixes and exchange them as front-coded runs: of each suffix, only what differs
from the one before.  A loser tree merges the runs and never compares a prefix that is known to be
shared.  Neighbours in the merged order that share their gram are then compared string by string.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.hashing import ByteHashes, mix, text_bytes, text_chunks
from receivo.llm.language_model import bit_of, merged, segment_of
from receivo.session import stored

LENGTH = 200
GRAM = 100
STARTS = LENGTH - GRAM + 1           # grams in a string
SLICE = 1 << 22                      # strings handled at once; places must fit 24 bits
RUN_BYTES = 32 << 20                 # suffixes a task sorts before it sends a run
FILTER_SEGMENTS = 64
MAX_FILTER_BYTES = 64 << 20
SAMPLE_GRAMS = 20_000                # picks the bounds of the sorted ranges
RANGE_GRAMS = 10_000                 # repeated grams in a range


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    blocks = np.concatenate([values, np.full(-len(values) % width, values.max(initial=0))]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def suffixes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, ByteHashes, np.ndarray]:
    """Text bytes, row offsets, their hashes and (row, first string, number of strings, place) of each suffix."""
    data, offsets = text_bytes(column)
    hashes = ByteHashes(data)
    long_ = np.flatnonzero(np.diff(offsets) >= LENGTH)
    found = [np.zeros((0, 4), np.int64)]
    for row in long_:
        for low in range(offsets[row], offsets[row + 1] - LENGTH + 1, SLICE):
            strings = min(SLICE, offsets[row + 1] - LENGTH + 1 - low)
            at = np.arange(low, low + strings + STARTS - 1)
            order = (hashes.of(at, at + GRAM) & ~np.uint64(0xFFFFFF)) | (at - low).astype(np.uint64)
            place = (_sliding_least(order, STARTS) & np.uint64(0xFFFFFF)).astype(np.int64) + low
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            found.append(np.stack([np.full(len(first), row), first + low,
                                   np.diff(np.append(first, strings)), place[first]], axis=1))
    return data, offsets, hashes, np.concatenate(found)


def grams_at(hashes: ByteHashes, places: np.ndarray) -> np.ndarray:
    """Keys of the grams at places; mixed once more, since the least hashes were picked."""
    return mix(hashes.of(places, places + GRAM) + np.uint64(1))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = [np.zeros(0, np.uint64)]
    for batch in text_chunks(batches):
        _, _, hashes, found = suffixes(batch["text"])
        waiting.append(grams_at(hashes, found[:, 3]))
    keys = np.concatenate(waiting)
    keys, counts = merged(keys, np.ones(len(keys), np.int64))
    for at in range(0, len(keys), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 100_000].view(np.int64)),
                                          pa.array(counts[at:at + 100_000])], ["gram", "n"])


class GramFilter:
    """A Bloom filter of the grams that occur more than once; a false hit only costs a comparison."""

    def __init__(self, grams: DataFrame, count: int):
        size = np.uint64(min(MAX_FILTER_BYTES, count * 10 // 8 + 1024) * 8 // FILTER_SEGMENTS // 8 * 8)

        def fill(group: pd.DataFrame) -> pd.DataFrame:
            keys, bits = group["gram"].to_numpy().view(np.uint64), np.zeros(int(size), bool)
            for probe in range(3):
                bits[bit_of(keys, 1, probe, size)] = True
            segment = segment_of(keys[:1], FILTER_SEGMENTS)
            return pd.DataFrame({"segment": segment, "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        top = F.shiftrightunsigned("gram", 64 - FILTER_SEGMENTS.bit_length() + 1)
        self.size, self.bits = size, np.zeros((FILTER_SEGMENTS, int(size) // 8), np.uint8)
        for r in grams.groupBy(top.alias("top")).applyInPandas(fill, "segment long, bits binary").collect():
            self.bits[r.segment] = np.frombuffer(r.bits, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        segment, found = segment_of(keys, FILTER_SEGMENTS), np.ones(len(keys), bool)
        for probe in range(3):
            bit = bit_of(keys, 1, probe, self.size)
            found &= (self.bits[segment, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        return found


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share `known` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    step = 16
    while a[known:known + step] == b[known:known + step]:
        known += step
    while a[known] == b[known]:
        known += 1
    return known


def front_coded(strings: list[bytes]) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Sorted strings as shared prefix lengths, the bytes after them, and the lengths of those."""
    shared = [shared_prefix(a, b) for a, b in zip([b"", *strings], strings)]
    tails = [s[n:] for s, n in zip(strings, shared)]
    return np.array(shared, "<u2"), b"".join(tails), np.array([len(t) for t in tails], "<u2")


def _decoded(shared: np.ndarray, tails: bytes, lengths: np.ndarray) -> Iterator[tuple[int, bytes]]:
    last, at = b"", 0
    for n, length in zip(shared.tolist(), lengths.tolist()):
        last = last[:n] + tails[at:at + length]
        at += length
        yield n, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (prefix shared with the string before, string).

    Yields (run, prefix shared with the string before in the merged order, string).  The tree keeps,
    for every string that lost a match, how much it shares with the last one that went out; of two
    strings the one that shares more comes first, and only equals are compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    strings = [head[1] if head else None for head in heads]
    known = [0] * size

    def first(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs' heads; updates what the loser shares with the winner."""
        if strings[a] is None or strings[b] is None:
            return (b, a) if strings[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        common = shared_prefix(strings[a], strings[b], known[a])
        winner, loser = (a, b) if strings[a][common:] <= strings[b][common:] else (b, a)
        known[loser] = common
        return winner, loser

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = first(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    while strings[top] is not None:
        yield top, known[top], strings[top]
        head = next(runs[top], None)
        known[top], strings[top] = head if head else (0, None)
        node = (top + size) // 2
        while node:
            top, losers[node] = first(top, losers[node])
            node //= 2


def _runs(bounds: list[bytes], filter_) -> callable:
    """A function that sends a task's suffixes as sorted, front-coded runs, one for each range."""
    def send(found: dict) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(3).compress
        keys = sorted(found)
        ranges = np.searchsorted(np.array(bounds, dtype=object), np.array([k[0][:GRAM] for k in keys], dtype=object),
                                 side="right") if keys else np.zeros(0, int)
        out = []
        for range_ in np.unique(ranges):
            own = keys[np.searchsorted(ranges, range_):np.searchsorted(ranges, range_, side="right")]
            shared, tails, lengths = front_coded([forward for forward, _ in own])
            places = np.array([(i, *place) for i, key in enumerate(own) for place in found[key]], "<i8")
            out.append({"range": int(range_), "shared": shared.tobytes(), "tails": pack(tails), "lengths": lengths.tobytes(),
                        "backs": pack(b"".join(back for _, back in own)),
                        "back_lengths": np.array([len(back) for _, back in own], "<u2").tobytes(),
                        "places": places.tobytes()})
        yield pd.DataFrame(out, columns=["range", "shared", "tails", "lengths", "backs", "back_lengths", "places"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(list), 0
        for batch in text_chunks(batches):
            doc_ids, text_ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "text_id"))
            data, offsets, hashes, suffix = suffixes(batch["text"])
            suffix = suffix[filter_.value.holds(grams_at(hashes, suffix[:, 3]))]
            text = data.tobytes()
            for row, low, strings, place in suffix.tolist():
                key = text[place:low + strings - 1 + LENGTH], text[low:place]
                if key not in found:
                    size += len(key[0]) + len(key[1]) + 200
                size += 100
                found[key].append((doc_ids[row], text_ids[row], low - offsets[row]))
            if size > RUN_BYTES:
                yield from (pa.RecordBatch.from_pandas(x, preserve_index=False) for x in send(found))
                found, size = defaultdict(list), 0
        yield from (pa.RecordBatch.from_pandas(x, preserve_index=False) for x in send(found) if len(x))
    return runs


def _repeated(contexts: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each context, which of its strings occur more than once among all contexts."""
    sizes = np.array([len(c) - LENGTH + 1 for c in contexts])
    starts = np.cumsum([0] + [len(c) for c in contexts])[:-1]
    hashes = ByteHashes(np.frombuffer(b"".join(contexts), np.uint8))
    bounds = np.cumsum(sizes)[:-1]
    at = np.arange(sizes.sum()) + np.repeat(starts - np.concatenate([[0], bounds]), sizes)
    _, inverse, counts = np.unique(hashes.of(at, at + LENGTH), return_inverse=True, return_counts=True)
    return np.split((counts[inverse] > 1) | np.repeat(copies > 1, sizes), bounds)


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """Merge a range's runs and find the repeated stretches: doc_id, text_id, start, end in bytes."""
    runs, backs, places, unpack = [], [], [], zstandard.ZstdDecompressor().decompress
    for r in group.itertuples():
        runs.append(_decoded(np.frombuffer(r.shared, "<u2"), unpack(r.tails), np.frombuffer(r.lengths, "<u2")))
        ends = np.cumsum(np.frombuffer(r.back_lengths, "<u2"), dtype=np.int64)
        before = unpack(r.backs)
        backs.append(iter([before[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]))
        place = np.frombuffer(r.places, "<i8").reshape(-1, 4)
        places.append(iter(np.split(place[:, 1:], np.searchsorted(place[:, 0], np.arange(1, len(ends))))))
    out: list[np.ndarray] = []
    alike: dict[bytes, list[np.ndarray]] = defaultdict(list)      # contexts that share their gram
    waiting: dict[bytes, list[np.ndarray]] = {}

    def settle() -> None:
        contexts = list(waiting)
        refs = [np.concatenate(waiting[c]) for c in contexts]
        for context, own, flags in zip(contexts, refs, _repeated(contexts, np.array([len(r) for r in refs]))):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
            for start, end in zip(edges[::2], edges[1::2]):
                out.append(np.hstack([own[:, :2], own[:, 2:] + [[start, end - 1 + LENGTH]]]))
        waiting.clear()

    size = 0
    for run, shared, forward in merge_runs(runs):
        if shared < GRAM:
            if len(alike) > 1 or any(len(refs) > 1 or len(refs[0]) > 1 for refs in alike.values()):
                waiting.update(alike)
                size += sum(map(len, alike))
            alike = defaultdict(list)
            if size > 1 << 20:
                settle()
                size = 0
        alike[next(backs[run]) + forward].append(next(places[run]))
    waiting.update(alike)
    if waiting:
        settle()
    found = np.concatenate(out) if out else np.zeros((0, 4), np.int64)
    return pd.DataFrame(found, columns=["doc_id", "text_id", "start", "end"])


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Stretches of bytes covered by repeated strings of LENGTH bytes: doc_id, text_id, start, end.

    `texts` has doc_id, text_id and text.  Stretches of one text may overlap.
    """
    grams = stored(texts.select("text").mapInArrow(_gram_counts, "gram long, n long").groupBy("gram")
                   .agg(F.sum("n").alias("n")).filter("n > 1").select("gram"), "repeated-grams")
    count = grams.count()
    context = texts.sparkSession.sparkContext
    filter_ = context.broadcast(GramFilter(grams, count))

    def some_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            data, _, hashes, suffix = suffixes(batch["text"])
            keys = grams_at(hashes, suffix[:, 3])
            places = suffix[(keys % np.uint64(one_in) == 0) & filter_.value.holds(keys), 3]
            yield pa.RecordBatch.from_arrays([pa.array([data[p:p + GRAM].tobytes() for p in places], pa.binary())],
                                             ["gram"])

    ranges = max(6, count // RANGE_GRAMS)
    one_in = max(1, count // SAMPLE_GRAMS)
    seen = sorted(bytes(r.gram) for r in texts.select("text").mapInArrow(some_grams, "gram binary").distinct().collect())
    bounds = sorted({seen[len(seen) * i // ranges] for i in range(1, ranges)}) if seen else []
    runs = texts.mapInArrow(_runs(bounds, filter_), "range long, shared binary, tails binary, lengths binary, "
                                                    "backs binary, back_lengths binary, places binary")
    return runs.groupBy("range").applyInPandas(_merge, "doc_id long, text_id long, start long, end long")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts elsewhere.

    `docs` has doc_id and text; strings count across all texts and within one, but not across the
    border of two.  Returns for each row doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and kept, the remaining bytes, which may cut a character.  Null texts count as empty; all copies of a
    repeated row lose what they share.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    stretches = repeated_stretches(texts).groupBy("doc_id", "text_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("stretches"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            out = []
            for text, found in zip(batch["text"].to_pylist(), batch["stretches"].to_pylist()):
                text, kept, at, spans, end = (text or "").encode(), [], 0, 0, -1
                for stretch in found or []:
                    if stretch["start"] > end:
                        spans += 1
                        kept.append(text[at:stretch["start"]])
                    at = end = max(end, stretch["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), spans, kept))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(stretches, ["doc_id", "text_id"], "left").select("doc_id", "text", "stretches").mapInArrow(
        removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
