"""Mixing sources to target weights.

The words of each source, laid end to end, are cut into blocks of a fixed length.  The mix is a
list of slots, dealt to output shards.  Each shard draws how many of its slots every source
fills; the draws are multinomial under the condition that a source's slots add up to its target.
A source's slots then walk through its blocks in pseudorandom order, once per epoch, and a join
by block number finds the words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivo.llm.hashing import mix, seeds
from receivo.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
DOCS_PER_BUCKET = 5_000
MAX_SOURCES = 100_000
NUMPY_DRAW_LIMIT = 10**9


def target_sizes(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the total of `sizes` by weight; no target exceeds `most` times its source's size.

    What a full source can't take is shared again among the others by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _log_chance(n: int, k: int, p: float) -> float:
    """Log of the chance of k hits in n tries."""
    return (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            + k * math.log(p) + (n - k) * math.log1p(-p))


def _hits(marked: int, others: int, drawn: int, draw: np.random.Generator) -> int:
    """How many of `drawn` slots out of all are marked, at sizes that numpy's own draw refuses.

    Two binomial counts, given that they add up to `drawn`, have this distribution: the smaller side
    is drawn freely and kept as often as the other side is likely to have the rest.
    """
    few, many = sorted((marked, others))
    if not few or not drawn or drawn == few + many:
        return marked * drawn // max(few + many, 1)
    share = drawn / (few + many)
    likeliest = _log_chance(many, min(many, int((many + 1) * share)), share)
    while True:
        hits = int(draw.binomial(few, share))
        if 0 <= drawn - hits <= many and math.log(1 - draw.random()) <= _log_chance(many, drawn - hits, share) - likeliest:
            return hits if few == marked else drawn - hits


def _split(counts: np.ndarray, first: int, draw: np.random.Generator) -> np.ndarray:
    """How many of each source's slots fall among the first `first` of all."""
    total = int(counts.sum())
    if total < NUMPY_DRAW_LIMIT:
        return draw.multivariate_hypergeometric(counts, first, method="marginals")
    part = np.zeros_like(counts)
    for source in np.flatnonzero(counts):
        total -= int(counts[source])
        part[source] = _hits(int(counts[source]), total, first, draw)
        first -= int(part[source])
    return part


def shard_draws(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots per source before this shard, and in it.

    All slots are halved again and again down to the shard.  Every halving has its own random
    stream, so each shard finds its draw alone and all draws fit together.
    """
    before, counts, low, high = np.zeros_like(quotas), quotas, 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = _split(counts, min((middle - low) * SHARD_SLOTS, int(counts.sum())),
                      np.random.default_rng([seed, low, high]))
        if shard < middle:
            counts, high = left, middle
        else:
            before, counts, low = before + left, counts - left, middle
    return before, counts


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1, evaluated at `index`.

    Four Feistel rounds permute the next power of four; values outside go round again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low, keys = (np.uint64(1) << half) - np.uint64(1), seeds(4, key)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _placed(docs: DataFrame) -> DataFrame:
    """Rows with words, each with the position of its first word in its source.

    Running totals go through hashed buckets of documents, so a source with most rows is
    spread over many tasks.
    """
    buckets = max(1, docs.count() // DOCS_PER_BUCKET)
    docs = docs.filter("size > 0").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    key = ["source_no", "bucket"]
    totals = docs.groupBy(*key).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket")
    totals = totals.select(*key, (F.sum("words").over(earlier) - F.col("words")).alias("bucket_start"))
    inside = Window.partitionBy(*key).orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (docs.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(totals, key)
            .select("doc_id", "text_id", "row", "source_no", "size", (F.col("bucket_start") + F.col("inner")).alias("start")))


def mix_sources(docs: DataFrame, weights=lambda position, source: position % 3 + 1,
                seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Draw a mix as large as all documents together, each source near its target weight.

    `docs` has doc_id, source and text; `weights(position, source)` weighs the sources, which
    are numbered by code point with null last.  No source is repeated more than three times.

    Returns (documents, pieces).  documents: doc_id, text_id (a hash of the text), row (tells
    repeated rows apart), size in words, source, source_size, target.  pieces: shard, slot,
    doc_id, text_id, row, epoch, first_word, n_words; the pieces of one slot, up to 64 words in all, form one block of the mix.

    Null texts count as empty.  Rows without words are in documents but not in the mix, an
    empty table gives two empty ones, and other columns are ignored.  More than MAX_SOURCES
    sources raise ValueError, since each shard draws from all of them.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"), F.monotonically_increasing_id().alias("row"))
    sized = stored(sized, "mix-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in found]
    targets = target_sizes(sizes, [weights(i, r.source) for i, r in enumerate(found)])
    sources = spark.createDataFrame(
        [(i, r.source, s, t) for i, (r, s, t) in enumerate(zip(found, sizes, targets))],
        "source_no int, source string, source_size long, target double")
    rows = sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).drop(sources.source)

    size, target = np.array(sizes, dtype=np.int64), np.array(targets)
    blocks = -(-size // BLOCK_WORDS)
    epochs = np.floor(target / np.maximum(size, 1)).astype(np.int64)
    part = np.rint((target - epochs * size) / BLOCK_WORDS).astype(np.int64)
    quotas = epochs * blocks + np.minimum(part, blocks)
    shards = -(-int(quotas.sum()) // SHARD_SLOTS)

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(x) for batch in batches for x in batch["id"]):
            before, counts = shard_draws(quotas, shard, shards, seed)
            out = []
            for s in np.flatnonzero(counts):
                draw = before[s] + np.arange(counts[s])
                epoch, index = draw // blocks[s], draw % blocks[s]
                for e in np.unique(epoch):
                    index[epoch == e] = permuted(index[epoch == e], int(blocks[s]),
                                                 int(seed * 1_000_003 + s * 31 + e) % 2**31)
                out.append(pd.DataFrame({"source_no": np.int32(s), "epoch": epoch.astype(np.int32),
                                         "block": index}))
            drawn = pd.concat(out)
            drawn["shard"] = shard
            drawn["slot"] = np.random.default_rng([seed, shard]).permutation(len(drawn))
            yield drawn

    drawn = spark.range(0, shards, 1, max(1, min(shards, 10_000))).mapInPandas(
        slots, "source_no int, epoch int, block long, shard long, slot long")
    length = F.lit(BLOCK_WORDS)
    in_blocks = (_placed(rows)
                 .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length),
                                                           F.floor((F.col("start") + F.col("size") - 1) / length))))
                 .withColumn("first_word", F.greatest(F.col("block") * length - F.col("start"), F.lit(0)))
                 .withColumn("n_words", F.least((F.col("block") + 1) * length - F.col("start"), "size")
                             - F.col("first_word")))
    # Spark takes the slots for as small as the list of shards; without the hint it would broadcast them all.
    pieces = drawn.hint("merge").join(in_blocks, ["source_no", "block"]).select(
        "shard", "slot", "doc_id", "text_id", "row", "epoch", "first_word", "n_words")
    return rows.drop("source_no"), pieces


def _cut(text: str, runs: list[dict]) -> list[str]:
    """The text from the first to the last word of each run, with the white space between."""
    words = [m.span() for m in re.finditer(WORD, text)]
    return [text if run["n_words"] == len(words)
            else text[words[run["first_word"]][0]:words[run["first_word"] + run["n_words"] - 1][1]] for run in runs]


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of `docs`.

    Neighbouring pieces of a document that fall in one epoch are joined again.  A document thus
    comes whole once for every full epoch of its source, and in the last epoch in the parts drawn.
    n_chars, if there, is the length of the new text; documents without words don't appear.
    """
    _, pieces = mix_sources(docs)
    key = ["doc_id", "text_id", "row", "epoch"]
    ordered = Window.partitionBy(*key).orderBy("first_word")
    after_gap = F.col("first_word") != F.coalesce(F.lag(F.col("first_word") + F.col("n_words")).over(ordered), F.lit(-1))
    runs = (pieces.withColumn("after_gap", after_gap.cast("int")).withColumn("run", F.sum("after_gap").over(ordered))
            .groupBy(*key, "run").agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"))
            .groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("epoch", "row", "first_word", "n_words")))
                                              .alias("runs")))

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([_cut(text, r) for text, r in zip(texts, runs)])

    columns = [F.length("part").cast("long").alias(c) if c == "n_chars" else F.col("part").alias(c) if c == "text"
               else F.col(f"doc.`{c}`") for c in docs.columns]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.struct(*docs.columns).alias("doc"))
    return (texts.dropDuplicates(["doc_id", "text_id"]).join(runs, ["doc_id", "text_id"])
            .select("doc", F.explode(cut("doc.text", "runs")).alias("part")).select(*columns))
