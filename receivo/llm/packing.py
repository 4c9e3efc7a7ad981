"""Best-fit packing of tokenised documents into fixed-length sequences.

The plan works on counts of lengths, never on single documents: there are at most as many
lengths as a sequence has tokens, whatever the corpus.  Gaps are first filled exactly by one,
two or three pieces whose lengths add up to the gap, as far as the counts go; what stays is
packed best-fit.  Documents then take their places by their number among pieces of equal length.
"""

from __future__ import annotations

import json
import re
import string
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from receivo.llm.hashing import text_chunks
from receivo.session import stored

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 20_000
SEPARATOR = b"\x01"
# Cuts between letters and punctuation, whatever stands around them.
LETTERS_OR_MARKS = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
MARKS = string.punctuation.encode()
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
PIECES_PER_BUCKET = 20_000


def _cuts_at_marks(vocabulary: str) -> bool:
    """Whether a tokenizer ignores case and takes letters and the punctuation after them one by one."""
    parts = json.loads(vocabulary)
    steps = (parts.get("normalizer") or {}).get("normalizers", [])
    cuts = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return ([step["type"] for step in steps] == ["NFC", "Replace", "Lowercase"]
            and steps[1]["pattern"] == {"Regex": "\\s+"} and [cut["type"] for cut in cuts] == ["Split", "ByteLevel"]
            and cuts[0]["pattern"] == {"Regex": LETTERS_OR_MARKS} and cuts[0]["behavior"] == "Removed"
            and cuts[0]["invert"] and not cuts[1]["add_prefix_space"] and not cuts[1]["use_regex"])


class CachedTokenizer:
    """Token ids of whole texts, with the ids of words met before taken from a cache.

    Cutting at ASCII white space doesn't change the ids of a tokenizer that drops white space
    and never merges across it.  The cache is emptied when full.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.cuts_at_marks = _cuts_at_marks(vocabulary)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0xC0, 0x180)}
        self.known: dict[bytes, bytes] = {}
        self.separator, = self._encoded(SEPARATOR)

    def _encoded(self, text: bytes) -> np.ndarray:
        found, = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4")

    def _learn_letters(self, new: list[bytes]) -> list[bytes]:
        """Learn the words of Latin letters, with or without punctuation after them; return the others.

        The letters go straight to the model, once for all ways to write and end a word.
        """
        known, others = self.known, []
        for word in new:
            letters = word.rstrip(MARKS)
            text = letters.decode()
            if not LATIN.fullmatch(text):
                others.append(word)
                continue
            text = text.lower()
            lower = text.encode()
            ids = known.get(lower)
            if ids is None:
                found = [token.id for token in self.model.tokenize(text if text.isascii() else text.translate(self.letters))]
                ids = known[lower] = struct.pack(f"<{len(found)}I", *found)
            if len(letters) < len(word):
                marks = word[len(letters):]
                if marks not in known:
                    known[marks] = self._encoded(marks).tobytes()
                ids += known[marks]
            known[word] = ids
        return others

    def _learn(self, new: list[bytes]) -> None:
        """Encode many words as one text, which costs half as much as one by one.

        A control character, a token of its own, stands after each word; words that hold it
        themselves are encoded alone.
        """
        if self.cuts_at_marks:
            new = self._learn_letters(new)
        for word in [w for w in new if SEPARATOR in w]:
            self.known[word] = self._encoded(word).tobytes()
        plain = [w for w in new if SEPARATOR not in w]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            group = plain[at:at + WORDS_AT_ONCE]
            ids = self._encoded(b"".join([word + b" " + SEPARATOR + b" " for word in group]))
            ends = 4 * np.flatnonzero(ids == self.separator)
            starts = np.concatenate([[0], ends[:-1] + 4])
            cells = ids.tobytes()
            for word, start, end in zip(group, starts.tolist(), ends.tolist(), strict=True):
                self.known[word] = cells[start:end]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        cut = [text.encode().split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn(list(set().union(*cut) - self.known.keys()))
        for words in cut:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> CachedTokenizer:
    """The tokenizer of a worker process, which keeps it and its cache from task to task."""
    return CachedTokenizer(vocabulary)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                     keep_ids: bool = False) -> DataFrame:
    """Token ids of every text plus an end id, cut only where longer than `capacity`.

    `docs` has doc_id and text; null texts count as empty and give the end id alone.  Returns
    doc_id, row, piece, start, length and ids_crc32 (of the ids as little-endian 32-bit
    numbers), and the ids themselves with `keep_ids`.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary.value)
        for batch in text_chunks(batches):
            out = defaultdict(list)
            texts = [text or "" for text in batch["text"].to_pylist()]
            for doc_id, row, ids in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(),
                                        tokenizer.ids(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    values = doc_id, row, piece, at // 4, len(part) // 4, zlib.crc32(part), part
                    for name, value in zip(names, values):
                        out[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[n], type=t) for n, t in zip(names, types)], names)

    names = ["doc_id", "row", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = ("doc_id long, row long, piece int, start long, length long, ids_crc32 long"
              + ", ids binary" * keep_ids)
    return docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")) \
        .mapInArrow(pieces, schema)


def _exact_fill(gap: int, counts: np.ndarray) -> tuple[int, ...]:
    """One, two or three available lengths that add up to `gap`, or nothing."""
    if gap and counts[gap]:
        return (gap,)
    lengths = np.flatnonzero(counts[:gap])[::-1]

    def pair(total: int, spent: int = 0) -> tuple[int, ...]:
        first = lengths[(lengths < total) & (2 * lengths >= total)]
        left = counts[total - first] - (total - first == spent)
        left -= first == total - first
        fit = first[(left > 0) & (counts[first] > (first == spent))]
        return (int(fit[0]), int(total - fit[0])) if len(fit) else ()

    if two := pair(gap):
        return two
    for longest in lengths[3 * lengths >= gap]:
        if two := pair(gap - int(longest), int(longest)):
            return (int(longest), *two)
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack counts[n] pieces of each length n into sequences of len(counts) - 1 tokens.

    The longest piece left opens a sequence.  Pieces that fill its gap exactly come next; where there
    are none, the longest that fits goes in and what then remains is tried again.

    Returns (lengths in a sequence, number of such sequences), using every piece once.
    """
    counts, capacity, plan = counts.copy(), len(counts) - 1, []
    for length in range(capacity, 0, -1):
        while counts[length]:
            used, gap, left = [length], capacity - length, counts.copy()
            left[length] -= 1
            while gap and left[:gap + 1].any():
                for n in _exact_fill(gap, left) or (int(np.flatnonzero(left[:gap])[-1]),):
                    used.append(n)
                    left[n] -= 1
                    gap -= n
            times = min(int(counts[n]) // used.count(n) for n in used)
            for n in used:
                counts[n] -= times
            plan.append((tuple(used), times))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """For each length: rows (first piece number, first sequence, offset) in order of piece number."""
    taken, places, sequence = [0] * (capacity + 1), defaultdict(list), 0
    for used, times in plan:
        offset = 0
        for length in used:
            places[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored `pieces` (doc_id, row, piece, length, ...).

    Lengths run from 1 to `capacity`.  Every piece gets one place, sequences are filled without
    gaps from offset 0, and an empty table stays empty.
    """
    buckets = max(1, pieces.count() // PIECES_PER_BUCKET)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "row", "piece"), F.lit(buckets)))
    key = ["length", "bucket"]
    totals = stored(pieces.groupBy(*key).agg(F.count("*").alias("n")), "pack-lengths")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r.length] = r["n"]
    spark = pieces.sparkSession
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts), capacity))
    earlier = Window.partitionBy("length").orderBy("bucket")
    totals = totals.select(*key, (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    inside = Window.partitionBy(*key).orderBy("doc_id", "row", "piece")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
        for value, at in length.groupby(length.to_numpy()).indices.items():
            rows = places.value[value]
            n = number.to_numpy()[at]
            group = rows[np.searchsorted(rows[:, 0], n, side="right") - 1]
            sequence[at], offset[at] = group[:, 1] + n - group[:, 0], group[:, 2]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = (pieces.withColumn("number", F.row_number().over(inside) - 1).join(totals, key)
                .withColumn("place", place("length", F.col("number") + F.col("before"))))
    return numbered.select(*[c for c in pieces.columns if c != "bucket"], "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most `capacity` tokens as the plan finds.

    Returns one row per piece: doc_id, row, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return pack_pieces(stored(tokenized_pieces(docs, tokenizer_path, capacity), "pack-pieces"), capacity)
