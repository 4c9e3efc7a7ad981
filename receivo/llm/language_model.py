"""Scoring texts with word counts of a corpus, kept in a log-frequency Bloom filter.

The filter holds word and word-pair counts rounded to powers of two: an entry that occurs c times
is put in once for each level up to log2(c).  A reader probes level after level and takes the
last one found as the count.  Entries that occur once, most of all, stay outside.  So that the
filter never outgrows MAX_FILTER_BYTES, a large corpus raises this threshold.  Levels below it are looked
up in the stored counts instead, so every entry counts alike, however large the corpus is.

A word's probability mixes its share of the corpus with its share of what follows the word before.
Pairs count with the least that their level stands for and the word before with its exact count,
or the most that its level stands for, so the probabilities of all words never add up to more than 1.

The plain unigram score beside it rests on exact counts of all words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from receivo.llm.hashing import Words, mix, text_chunks, words
from receivo.session import stored

END = np.uint64(0x5BD1E9955BD1E995)      # stands for the end of a text
LEVELS = 40
PROBES = 3
LEAST_LEVEL = 2                          # of entries that occur twice
BITS_PER_ENTRY = 8
MAX_FILTER_BYTES = 64 << 20
MAX_FREQUENT = 1 << 17
ADDED = 0.1                              # added to every count
PAIR_WEIGHT = 0.4
FLUSH_ENTRIES = 3_000_000
SEGMENT_BYTES = 16 << 20                 # of text for each segment of the filter
LOOKUP_BYTES = 16 << 20                  # of keys looked up in a segment by one task


def _tokens(column: pa.Array) -> Words:
    """The words of each row and one end after them."""
    found = words(column)
    rows = len(found.bounds) - 1
    token = np.insert(found.hash, found.bounds[1:], END)
    bounds = found.bounds + np.arange(rows + 1)
    return Words(np.repeat(np.arange(rows), np.diff(bounds)), token, bounds)


def _pairs(tokens: Words) -> np.ndarray:
    """A hash of each token with the one before it; the first of a text follows an end."""
    before = np.empty_like(tokens.hash)
    before[1:] = tokens.hash[:-1]
    before[tokens.bounds[:-1]] = END
    return mix(before * np.uint64(0x9FB21C651E98DF25) + tokens.hash)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the counts of equal ones added up."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def distinct_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def _counted(take: Callable[[Words], np.ndarray], batches: Iterator[pa.RecordBatch],
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes and counts of a task's texts, merged as far as memory allows."""
    keys, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for batch in text_chunks(batches):
        waiting.append(take(_tokens(batch["text"])))
        size += len(waiting[-1])
        if size > FLUSH_ENTRIES:
            new, times = distinct_counts(np.concatenate(waiting))
            keys, counts = merged(np.concatenate([keys, new]), np.concatenate([counts, times]))
            waiting, size = [], 0
            if len(keys) > FLUSH_ENTRIES:
                yield keys, counts
                keys, counts = keys[:0], counts[:0]
    if waiting or len(keys):
        new, times = distinct_counts(np.concatenate([keys[:0], *waiting]))
        yield merged(np.concatenate([keys, new]), np.concatenate([counts, times]))


def word_counts(docs: DataFrame) -> DataFrame:
    """Exact count of every token of the texts, ends included: token (its hash), n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(lambda tokens: tokens.hash, batches):
            for at in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 100_000].view(np.int64)),
                                                  pa.array(counts[at:at + 100_000])], ["token", "n"])
    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.astype(float))[1], LEVELS)


def _least(levels: np.ndarray) -> np.ndarray:
    """The smallest count of each level; 0 for level 0, which unseen entries have."""
    return np.where(levels > 0, 2.0 ** (levels - 1), 0)


@dataclass
class CountFilter:
    """Segments of a Bloom filter, each as many bits as its entries need."""

    bits: np.ndarray                         # of all segments, one after the other
    starts: np.ndarray                       # first bit of each segment
    least: int                               # lowest level of the entries put in

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level stored for each key; 0 if it isn't there."""
        segment = segment_of(keys, len(self.starts) - 1)
        start, size = self.starts[segment], np.diff(self.starts)[segment].astype(np.uint64)
        found = np.zeros(len(keys), np.int64)
        todo = np.arange(len(keys))
        for level in range(1, LEVELS + 1):
            for probe in range(PROBES):
                at = start[todo] + bit_of(keys[todo], level, probe, size[todo])
                todo = todo[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            if not len(todo):
                break
            found[todo] = level
        return np.where(found >= self.least, found, 0)


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def bit_of(keys: np.ndarray, level: int, probe: int, size: np.ndarray) -> np.ndarray:
    """The bit, below `size`, that one of the PROBES probes tests for each key at a level."""
    salt = np.uint64((level * PROBES + probe + 1) << 33)
    return (mix((keys & np.uint64(0xFFFFFFFF)) + salt) % size).astype(np.int64)


def _by_segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The segments that sorted keys fall in, and the bounds of each one's keys."""
    cuts = np.searchsorted(segment_of(keys, segments), np.arange(segments + 1))
    filled = np.flatnonzero(np.diff(cuts))
    return filled, np.append(cuts[filled], len(keys))


def build_filter(docs: DataFrame, segments: int) -> tuple[CountFilter, DataFrame]:
    """Count all words and pairs of the texts and put them in a filter, as far as they fit.

    Also returns all of them by segment: keys, from the highest level down, and sizes, the number
    of keys of each level.

    Tasks exchange sorted blocks of 32-bit keys for each segment, so a frequent word is one
    entry of a block, and segments, picked by hash, stay even.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(lambda t: np.concatenate([t.hash, _pairs(t)]), batches):
            filled, cuts = _by_segment(keys, segments)
            short, counts = keys.astype("<u4"), np.minimum(counts, 2**31).astype("<u4")
            cells = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (short, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array(c, pa.binary()) for c in cells)],
                                             ["segment", "keys", "counts"])

    def levels(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = (np.concatenate([np.frombuffer(x, "<u4") for x in group[c]]) for c in ("keys", "counts"))
        keys, counts = merged(keys, counts.astype(np.int64))
        level = _level(counts)
        order = np.argsort(-level, kind="stable")
        sizes = np.bincount(level, minlength=LEVELS + 1)
        return pd.DataFrame({"segment": group["segment"][:1], "keys": [keys[order].astype("<u4").tobytes()],
                             "sizes": [sizes.astype(np.int64)]})

    counted = stored(docs.select("text").mapInArrow(blocks, "segment long, keys binary, counts binary")
                     .groupBy("segment").applyInPandas(levels, "segment long, keys binary, sizes array<long>"),
                     "ngram-levels")
    # An entry of level n takes n insertions; leave out the lowest levels until the rest fits.
    sizes = [r["n"] or 0 for r in counted.select(F.posexplode("sizes").alias("level", "n"))
             .groupBy("level").agg(F.sum("n").alias("n")).orderBy("level").collect()]
    wanted = [BITS_PER_ENTRY * sum(level * n for level, n in enumerate(sizes) if level >= least)
              for least in range(LEAST_LEVEL, LEVELS + 2)]
    least = LEAST_LEVEL + next(i for i, bits in enumerate(wanted) if bits <= 8 * MAX_FILTER_BYTES)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for keys, sizes in zip(batch["keys"], batch["sizes"]):
                above = np.cumsum(np.asarray(sizes)[::-1])[::-1]      # entries of each level or higher
                size = 64 + BITS_PER_ENTRY * int(sum(n * level for level, n in enumerate(sizes) if level >= least))
                size += -size % 8
                bits = np.zeros(size, dtype=bool)
                keys = np.frombuffer(keys, "<u4").astype(np.uint64)[:above[least] if least <= LEVELS else 0]
                for level in range(1, LEVELS + 1):
                    for probe in range(PROBES):
                        bits[bit_of(keys[:above[level]], level, probe, np.uint64(size))] = True
                out.append(np.packbits(bits, bitorder="little").tobytes())
            yield pd.DataFrame({"segment": batch["segment"], "bits": out})

    parts = {r.segment: r.bits for r in counted.mapInPandas(fill, "segment long, bits binary").collect()}
    cells = [np.frombuffer(parts.get(s, bytes(8)), np.uint8) for s in range(segments)]
    starts = 8 * np.concatenate([[0], np.cumsum([len(c) for c in cells])])
    return CountFilter(np.concatenate(cells), starts, least), counted


def _looked_up(filter_: CountFilter, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, then of all pairs, and their levels in the filter."""
    keys = np.concatenate([tokens.hash, _pairs(tokens)])
    distinct, inverse = np.unique(keys, return_inverse=True)      # frequent ones take the most probes
    return keys, filter_.levels(distinct)[inverse]


def _distinct(tokens: Words, wanted: np.ndarray) -> tuple[Words, np.ndarray]:
    """The distinct ones among the wanted tokens of each text, and how often each occurs in it."""
    row, token = tokens.row[wanted], tokens.hash[wanted]
    order = np.lexsort((token, row))
    row, token = row[order], token[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (token[1:] != token[:-1]))[:len(row)])
    times = np.diff(np.append(first, len(row)))
    return Words(row[first], token[first], np.searchsorted(row[first], np.arange(len(tokens.bounds)))), times


def _lists(tokens: Words, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(tokens.bounds.astype(np.int32)), pa.array(values))


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _with_asked(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Chunks of the rows, with the distinct keys of each chunk that the filter lacks.

    A chunk is one row: chunk, rows (packed, since they are written and shuffled) and asked
    (segment, keys).
    """
    asked_type = pa.list_(pa.struct([("segment", pa.int64()), ("keys", pa.binary())]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_, first = shared.value[2], TaskContext.get().partitionId() << 33
        for chunk, batch in enumerate(text_chunks(batches), first):
            keys, levels = _looked_up(filter_, _tokens(batch["text"]))
            keys, _ = distinct_counts(keys[levels == 0])
            filled, cuts = _by_segment(keys, len(filter_.starts) - 1)
            short = keys.astype("<u4")
            asked = [{"segment": s, "keys": short[a:b].tobytes()} for s, a, b in zip(filled.tolist(), cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([_packed(batch)], pa.binary()), pa.array([asked], asked_type)],
                ["chunk", "rows", "asked"])

    return stored(docs.mapInArrow(ask, "chunk long, rows binary, asked array<struct<segment:long,keys:binary>>"),
                  "ngram-asked")


def _answers(asked: DataFrame, counted: DataFrame, segments: int) -> DataFrame:
    """Levels of the keys asked for (chunk, segment, keys), a byte for each: chunk, segment, levels."""
    size = asked.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    slices = 1 + size // (segments * LOOKUP_BYTES)

    def answer(entries: pa.Table, asked: pa.Table) -> pa.Table:
        keys, levels = np.zeros(0, "<u4"), np.zeros(0, np.uint8)
        if len(entries) and len(asked):
            keys = np.frombuffer(entries["keys"][0].as_py(), "<u4")
            sizes = np.array(entries["sizes"][0].as_py())
            order = np.argsort(keys)
            keys, levels = keys[order], np.repeat(np.arange(len(sizes), dtype=np.uint8)[::-1], sizes[::-1])[order]
        found = []
        for cell in asked["keys"].to_pylist():
            wanted = np.frombuffer(cell, "<u4")
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            found.append((np.where(keys[at] == wanted, levels[at], 0).astype(np.uint8) if len(keys)
                          else np.zeros(len(wanted), np.uint8)).tobytes())
        return pa.table({"chunk": asked["chunk"], "segment": asked["segment"], "levels": pa.array(found, pa.binary())})

    entries = counted.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).groupBy("segment", "slice")
    sliced = asked.withColumn("slice", F.pmod(F.xxhash64("chunk"), F.lit(slices)).cast("int")).groupBy("segment", "slice")
    return entries.cogroup(sliced).applyInArrow(answer, "chunk long, segment long, levels binary")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of `training`, both with a column text.

    Returns the other columns of `docs` and: n_tokens (words and one end), n_known (tokens that
    occur in training), train_tokens, base_score (exact unigrams with ADDED on every count) and
    score (words given the word before, see above).  Null and empty texts consist of the
    end alone.  Repeated rows are scored each; an empty training table makes every word unseen.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(training), "word-counts")
    steps = counts.groupBy(F.ceil(F.log(1.1, "n")).alias("step")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).collect()
    total, distinct = sum(r.tokens for r in steps), sum(r.words for r in steps)
    least, room = 2**62, MAX_FREQUENT
    for r in sorted(steps, key=lambda r: -r.least):
        room -= r.words
        if room < 0:
            break
        least = r.least
    frequent = counts.filter(F.col("n") >= least).toPandas().sort_values("token")
    norm = np.log10(total + ADDED * (distinct + 1))
    segments = 1 << max(4, int(total * 6 / SEGMENT_BYTES).bit_length())
    built, counted = build_filter(training, segments)
    shared = spark.sparkContext.broadcast((frequent["token"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), built))
    others = [c for c in docs.columns if c != "text"]
    made = "n_tokens long, n_frequent long, frequent_score double, score double, token array<long>, times array<long>"

    def score(batch: pa.RecordBatch, answers: np.ndarray) -> pa.RecordBatch:
        """Scores of a chunk; `answers` are the levels of its distinct keys outside the filter, in order."""
        known, n, filter_ = shared.value
        tokens = _tokens(batch["text"])
        starts, key = tokens.bounds[:-1], tokens.hash.view(np.int64)
        at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
        is_known = known[at] == key if len(known) else np.zeros(len(key), bool)
        logs = np.zeros(len(key))
        logs[is_known] = np.log10(n[at[is_known]] + ADDED) - norm

        keys, levels = _looked_up(filter_, tokens)
        outside = levels == 0
        levels[outside] = answers[np.unique(keys[outside], return_inverse=True)[1]]
        single, pair = np.split(_least(levels), 2)
        # Exact where known; else at least and at most what the level says.
        exact = n[at] if len(known) else np.zeros(len(key))
        single, most = np.where(is_known, exact, single), np.where(is_known, exact, np.maximum(2 * single - 1, 0))
        before = np.empty_like(most)
        before[1:] = most[:-1]
        before[starts] = most[tokens.bounds[1:] - 1]      # of the end, which every text has
        given = np.minimum(pair, before) / np.maximum(before, 1)
        alone = (single + ADDED) / 10 ** norm
        smooth = np.log10(np.where(before > 0, PAIR_WEIGHT * given + (1 - PAIR_WEIGHT) * alone, alone))

        rare, times = _distinct(tokens, ~is_known)
        added = [pa.array(np.diff(tokens.bounds)), pa.array(np.add.reduceat(is_known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(logs, starts)), pa.array(np.add.reduceat(smooth, starts)),
                 _lists(rare, rare.hash.view(np.int64)), _lists(rare, times)]
        return pa.RecordBatch.from_arrays([*(batch[c] for c in others), *added], [*others, *names])

    def score_answered(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        levels = b"".join(answers.sort_by("segment")["levels"].to_pylist())
        batch = pa.ipc.open_stream(chunk["rows"][0].as_py()).read_next_batch()
        return pa.Table.from_batches([score(batch, np.frombuffer(levels, np.uint8))])

    names = [c.split()[0] for c in made.split(", ")]
    kept = docs.select(*others, "text")
    schema = StructType([*kept.drop("text").schema.fields, *StructType.fromDDL(made).fields])
    chunks = _with_asked(kept, shared)
    answers = _answers(chunks.select("chunk", F.inline("asked")), counted, segments)
    scores = chunks.select("chunk", "rows").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score_answered, schema)
    scored = stored(scores.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.inline(F.arrays_zip("token", "times")))
            .join(counts.filter(F.col("n") < least), "token", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare"),
                                F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + ADDED) - float(norm)))
                                .alias("rare_score")))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        *others, "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", zero)).alias("base_score"), "score")
