"""Phrases of a corpus: runs of two to four words that occur together more often than their parts suggest.

Counting follows the stripes pattern.  A prefix keys a counter of the words that come next, its
stripe.  Tasks build stripes of their own texts, and stripes of equal prefixes are merged entry by
entry.  An entry is the count of a longer phrase, which is the prefix of the next pass.

A phrase is only as frequent as its parts.  So each pass counts just the runs whose two shorter
parts were frequent in the pass before, as told by a bitmap of fixed size.  A bitmap that is too
small for the corpus lets some rare runs through, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivo.llm.bitmaps import id_bitmap
from receivo.llm.hashing import LOWER, ByteHashes, byte_set, mix, text_bytes, text_chunks, word_spans
from receivo.session import stored

BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")       # no phrase crosses one of these
SEPARATORS = BREAKS | byte_set(b" \t")
LONGEST = 4
LEAST_COUNT = 30
SHARE_OF_LONGER = 80                             # per cent: a phrase this often inside a longer one is dropped
TOP = 2_000
SCALE = 2_000_000                                # the score of a phrase whose parts never occur apart is half of it
FLUSH_ENTRIES = 2_000_000
BUCKET_WORDS = 1_000_000


def joined(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The id of a phrase: that of its prefix, mixed with that of its last word."""
    return mix(prefix * np.uint64(0x9FB21C651E98DF25) + word)


def _split(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch: their ids, which differ by language, pieces of text, rows, starts and ends, and the bytes."""
    data, offsets = text_bytes(batch["text"])
    data = LOWER[data]
    start, end, row = word_spans(data, offsets, SEPARATORS)
    language = batch["lang_id"].to_numpy().view(np.uint64)
    piece = np.cumsum(BREAKS[data])[start] + row
    return mix(ByteHashes(data).of(start, end) + language[row]), piece, row, start, end, data


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        ids, _, row, start, end, data = _split(batch)
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        text = data.tobytes()
        spelled = pa.array([text[a:b] for a, b in zip(start[first], end[first])], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(row[first])), spelled,
                                          pa.array(ids.view(np.int64)), pa.array(counts)], ["lang", "word", "id", "a"])


@dataclass
class Stripes:
    """Counters of next words for many prefixes, as one array each of all entries' prefixes, words and counts."""

    prefix: np.ndarray
    word: np.ndarray
    count: np.ndarray

    @classmethod
    def merged(cls, stripes: list[Stripes]) -> Stripes:
        """Add up the counters of equal prefixes, entry by entry."""
        prefix, word, count = (np.concatenate([getattr(s, name) for s in stripes]) for name in ("prefix", "word", "count"))
        key = joined(prefix, word)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        at = order[first]
        return cls(prefix[at], word[at], np.add.reduceat(count[order], first) if len(first) else count)

    def blocks(self, buckets: int) -> pa.RecordBatch:
        """The stripes packed by bucket: prefixes, the length of each one's stripe, and all entries.

        A long stripe is spread over 64 buckets by next word, so that no task gets all of it.
        """
        bucket = ((self.prefix >> np.uint64(32)) + (self.word >> np.uint64(58))) % np.uint64(buckets)
        order = np.lexsort((self.prefix, bucket))
        bucket, prefix = bucket[order], self.prefix[order]
        stripe = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (bucket[1:] != bucket[:-1]))[:len(prefix)])
        length = np.diff(np.append(stripe, len(prefix)))
        filled, first = np.unique(bucket, return_index=True)
        first = np.append(first, len(bucket))
        in_stripes = np.searchsorted(stripe, first)

        def cells(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
            return pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(filled.view(np.int64)), cells(prefix[stripe], in_stripes), cells(length.astype("<u4"), in_stripes),
             cells(self.word[order], first), cells(self.count[order], first)],
            ["bucket", "prefixes", "lengths", "words", "counts"])

    @classmethod
    def unpacked(cls, prefixes: bytes, lengths: bytes, words: bytes, counts: bytes) -> Stripes:
        return cls(np.repeat(np.frombuffer(prefixes, np.uint64), np.frombuffer(lengths, "<u4")),
                   np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64))


def _extended(texts: DataFrame, frequent: DataFrame, size: int, buckets: int, least: int) -> DataFrame:
    """Frequent phrases of `size` words, from the frequent ones with one word less: prefix, word, id, a."""
    may_be_frequent = texts.sparkSession.sparkContext.broadcast(id_bitmap(frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, entries = [], 0
        for batch in text_chunks(batches):
            word, piece, *_ = _split(batch)
            shorter = word
            for i in range(1, size - 1):
                shorter = joined(shorter[:-1], word[i:])
            known = may_be_frequent.value.holds(shorter)
            ends = piece[size - 1:]
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[:len(ends)] == ends)) if len(ends) else []
            if len(at):
                waiting.append(Stripes(shorter[at], word[at + size - 1], np.ones(len(at), np.int64)))
                entries += len(at)
            if entries > FLUSH_ENTRIES:
                waiting = [Stripes.merged(waiting)]
                entries = len(waiting[0].count)
                if entries > FLUSH_ENTRIES // 2:
                    yield waiting[0].blocks(buckets)
                    waiting, entries = [], 0
        if waiting:
            yield Stripes.merged(waiting).blocks(buckets)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        cells = zip(group["prefixes"], group["lengths"], group["words"], group["counts"])
        found = Stripes.merged([Stripes.unpacked(*row) for row in cells])
        often = found.count >= least
        prefix, word = found.prefix[often], found.word[often]
        return pd.DataFrame({"prefix": prefix.view(np.int64), "word": word.view(np.int64),
                             "id": joined(prefix, word).view(np.int64), "a": found.count[often]})

    packed = texts.mapInArrow(count, "bucket long, prefixes binary, lengths binary, words binary, counts binary")
    return packed.groupBy("bucket").applyInPandas(merge, "prefix long, word long, id long, a long")


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each phrase and each way to cut it in two, the ids of its parts."""
    for batch in batches:
        offsets = batch["words"].offsets.to_numpy()
        words = batch["words"].values.to_numpy().view(np.uint64)
        sizes = np.diff(offsets)
        out = []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            columns = [words[offsets[rows] + i] for i in range(size)]
            for cut in range(1, size):
                parts = []
                for part in (columns[:cut], columns[cut:]):
                    ids = part[0]
                    for word in part[1:]:
                        ids = joined(ids, word)
                    parts.append(pa.array(ids.view(np.int64)))
                out.append(pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows)), batch["a"].take(pa.array(rows)),
                     pa.array(np.full(len(rows), size, np.int32)), pa.array(np.full(len(rows), cut, np.int32)), *parts],
                    ["id", "a", "size", "cut", "first", "rest"]))
        yield from out


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT) -> DataFrame:
    """The `top` phrases of each language, by how rarely their parts occur apart.

    Texts are split at punctuation and line breaks, and the pieces at spaces and tabs; A-Z count as
    a-z.  A phrase of two to LONGEST words that occurs a >= `least` times is cut in two wherever
    that gives the lowest score, SCALE * a / (l + r), where the first part occurs l times and the
    rest r times.  A phrase of which SHARE_OF_LONGER per cent lie inside one longer phrase is dropped.

    `docs` has text and lang; other columns are ignored.  Null texts are empty, rows without a
    language form the language "und", and repeated rows count each time.  Returns lang, rank (from
    1; ties by count, then by phrase), phrase, a, l, r, n (all words of the language) and score.
    """
    language = F.coalesce("lang", F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("lang_id"), "text")
    words = stored(texts.mapInArrow(_distinct_words, "lang string, word string, id long, a long")
                   .groupBy("lang", "word", "id").agg(F.sum("a").alias("a")), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    buckets = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
    vocabulary = words.filter(F.col("a") >= least)

    phrases = [vocabulary.select("id", "lang", F.array("id").alias("words"), "a")]
    for size in range(2, LONGEST + 1):
        shorter = phrases[-1]
        longer = _extended(texts, shorter, size, buckets, least)
        phrases.append(stored(longer.join(shorter.select(F.col("id").alias("prefix"), "lang", "words"), "prefix").select(
            "id", "lang", F.concat("words", F.array("word")).alias("words"), "a"), "phrases"))
    counts = phrases[0].select("id", "a")
    for shorter in phrases[1:-1]:
        counts = counts.union(shorter.select("id", "a"))
    found = phrases[1]
    for longer in phrases[2:]:
        found = found.union(longer)

    cuts = stored(found.select("id", "words", "a").mapInArrow(
        _cuts, "id long, a long, size int, cut int, first long, rest long"), "phrase-cuts")
    # Products of counts may exceed 64 bits, so they are decimals; `div` doesn't round.
    wide = "cast({} as decimal(19,0))".format
    score = F.expr(f"{wide('a')} * {SCALE} div ({wide('l')} + {wide('r')})")
    scored = (cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
              .withColumn("score", score)
              .groupBy("id").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    within = (cuts.filter("size > 2 and cut = size - 1").select("first", "a")
              .union(cuts.filter("size > 2 and cut = 1").select("rest", "a")).toDF("id", "longer")
              .groupBy("id").agg(F.max("longer").alias("longer")))
    apart = found.join(within, "id", "left").filter(
        f"longer is null or 100 * {wide('longer')} < {SHARE_OF_LONGER} * {wide('a')}")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # All phrases that tie with the last one stay until they are spelled out.
    leading = apart.join(scored, "id").select("id", "lang", "words", "a", "lowest.*").withColumn(
        "place", F.rank().over(best)).filter(F.col("place") <= top)
    spelled = (leading.select("id", F.posexplode("words").alias("at", "word_id"))
               .join(vocabulary.select(F.col("id").alias("word_id"), "word"), "word_id")
               .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("id", F.array_join("spelled.word", " ").alias("phrase")))
    rank = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (leading.join(spelled, "id").withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
