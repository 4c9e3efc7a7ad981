"""A small convolutional text classifier, trained with numpy.

Words are hashed to embeddings; filters one, two and three words wide run over the text, and the
strongest response of each filter anywhere in the text feeds a logistic output.  The rule to
reject a text has a threshold for each language, set by a model that was trained without a fifth of
the labelled texts and scores those.

Every labelled text takes part.  They are dealt into parts of a fixed size; each part refines the
same first model, and the model used is the mean of what the parts arrived at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.hashing import byte_set, text_chunks, words
from receivo.session import stored

BUCKETS = 1 << 16
PAD = BUCKETS                    # stands after the last word, for filters that reach beyond it
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 6
BATCH = 128
PRIOR_DOCUMENTS = 20.0           # a word's class share is drawn to the mean as if by so many documents
MIN_LABELS = 200                 # a language with fewer kept-out labels takes the common threshold
WORDS_PER_PART = 8_000_000
KEPT_OUT = 5                     # one labelled text in so many sets the thresholds
STEPS = 10_000                   # thresholds are multiples of one in so many
UNIT = 2.0 ** 32                 # parts are added up in whole numbers, which gives the same sum in any order

_SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) != "'"))


def word_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of a text column, and the bounds of its rows in them."""
    found = words(column, _SEPARATORS)
    return (found.hash % np.uint64(BUCKETS)).astype(np.int32), found.bounds


def _padded(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put padding after every row, so that each has a window and none reaches into the next."""
    gap = max(WIDTHS)
    lengths = np.diff(bounds)
    starts = np.concatenate([[0], np.cumsum(lengths + gap)])
    out = np.full(starts[-1], PAD, dtype=np.int32)
    out[np.arange(len(ids)) + gap * np.repeat(np.arange(len(lengths)), lengths)] = ids
    return out, starts[:-1]


@dataclass
class Classifier:
    words: np.ndarray                       # (BUCKETS + 1, DIMENSIONS)
    filters: list[np.ndarray]               # for each width: (width, DIMENSIONS, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, ids: np.ndarray) -> list[np.ndarray]:
        """Response of each filter at every place, by width."""
        seen = self.words[ids]
        out = []
        for bank in self.filters:
            total = seen @ bank[0]
            for i in range(1, len(bank)):
                total[:-i] += seen[i:] @ bank[i]
            out.append(total)
        return out

    def numbers(self) -> np.ndarray:
        """All that is learnt, in rows of DIMENSIONS numbers, the words first."""
        rest = [*[bank.ravel() for bank in self.filters], self.bias, self.output, [self.offset]]
        rest = np.concatenate(rest).astype(float)
        return np.concatenate([self.words.ravel(), rest, np.zeros(-len(rest) % DIMENSIONS)]).reshape(-1, DIMENSIONS)

    @classmethod
    def of_numbers(cls, numbers: np.ndarray) -> Classifier:
        flat, size = numbers.astype(np.float32).ravel(), FILTERS * len(WIDTHS)
        shapes = [(BUCKETS + 1, DIMENSIONS), *[(w, DIMENSIONS, FILTERS) for w in WIDTHS], (size,), (size,), (1,)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        words, *filters, bias, output, offset = [x.reshape(shape).copy()
                                                 for x, shape in zip(np.split(flat, ends), shapes)]
        return cls(words, filters, bias, output, float(offset[0]))

    def scores(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) < 2:
            return np.zeros(0)
        ids, starts = _padded(ids, bounds)
        best = np.hstack([np.maximum.reduceat(r, starts) for r in self.responses(ids)])
        return 1 / (1 + np.exp(-(np.maximum(best + self.bias, 0) @ self.output + self.offset).astype(float)))


def _first_model(documents: int, toxic_documents: int, all_: np.ndarray, toxic: np.ndarray) -> Classifier:
    """Start from how many documents, and toxic ones, hold each word, which training then refines."""
    share = (toxic_documents + 0.5) / (max(documents, 1) + 1)
    odds = np.log((toxic + PRIOR_DOCUMENTS * share) / (all_ - toxic + PRIOR_DOCUMENTS * (1 - share)))
    draw = np.random.default_rng(5)
    embedding = draw.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = odds - np.log(share / (1 - share))
    embedding[PAD] = 0
    filters = [draw.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for bank in filters:
        bank[:, 0, :FILTERS // 2] += 1 / len(bank)
    size = FILTERS * len(WIDTHS)
    return Classifier(embedding, filters, np.zeros(size, np.float32),
                      np.full(size, 0.1, np.float32), float(np.log(share / (1 - share))))


def _learn(model: Classifier, ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
           rates: dict, step: float) -> None:
    """One step of adaptive gradient descent on a batch."""
    ids, starts = _padded(ids, bounds)
    ends = np.append(starts[1:], len(ids))
    responses = model.responses(ids)
    best = np.hstack([np.maximum.reduceat(r, starts) for r in responses]) + model.bias
    active = np.maximum(best, 0)
    error = (1 / (1 + np.exp(-(active @ model.output + model.offset))) - labels) / len(labels)
    back = (error[:, None] * model.output * (best > 0)).astype(np.float32)
    slopes = {"output": active.T @ error, "bias": back.sum(0), "offset": error.sum()}
    words_slope = np.zeros((0, DIMENSIONS), np.float32)
    touched = np.zeros(0, np.int64)
    for k, (bank, response) in enumerate(zip(model.filters, responses)):
        at = np.array([start + response[start:end].argmax(0) for start, end in zip(starts, ends)])
        mine = back[:, k * FILTERS:(k + 1) * FILTERS]
        slope = np.zeros_like(bank)
        for i in range(len(bank)):
            seen = ids[np.minimum(at + i, len(ids) - 1)]
            slope[i] = np.einsum("nfd,nf->df", model.words[seen], mine)
            touched = np.append(touched, seen.ravel())
            words_slope = np.vstack([words_slope, (mine[:, :, None] * bank[i].T[None]).reshape(-1, DIMENSIONS)])
        slopes[k] = slope

    def moved(name, value, slope):
        rates[name] = rates.get(name, 1e-6) + slope * slope
        return value - step * slope / np.sqrt(rates[name])

    model.output = moved("output", model.output, slopes["output"]).astype(np.float32)
    model.bias = moved("bias", model.bias, slopes["bias"])
    model.offset = float(moved("offset", model.offset, slopes["offset"]))
    model.filters = [moved(k, bank, slopes[k]) for k, bank in enumerate(model.filters)]
    rows, inverse = np.unique(touched, return_inverse=True)
    total = np.zeros((len(rows), DIMENSIONS), np.float32)
    np.add.at(total, inverse, words_slope)
    total[rows == PAD] = 0
    rates["words"][rows] += total * total
    model.words[rows] -= step * total / np.sqrt(rates["words"][rows])


def _best_threshold(steps: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest wrong decisions; of equals, the one nearest one half.

    `rows` texts, `toxic` of them labelled so, have scores of `steps` to under `steps` + 1 in STEPS.
    """
    clean_above = np.zeros(STEPS + 2)
    toxic_below = np.zeros(STEPS + 2)
    np.add.at(clean_above, steps, rows - toxic)
    np.add.at(toxic_below, steps + 1, toxic)
    wrong = clean_above[::-1].cumsum()[::-1] + toxic_below.cumsum()
    limits = np.arange(STEPS + 2) / STEPS
    return float(min(zip(wrong, abs(limits - 0.5), limits))[2])


def _fit(model: Classifier, docs: list[np.ndarray], labels: np.ndarray) -> None:
    """Refine the model on the word buckets of labelled documents."""
    labels = labels.astype(np.float32)
    order = np.random.default_rng(6).permutation(len(docs))
    rates = {"words": np.full((BUCKETS + 1, DIMENSIONS), 1e-6, np.float32)}
    for epoch in range(EPOCHS):
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            bounds = np.concatenate([[0], np.cumsum([len(docs[i]) for i in batch])])
            _learn(model, np.concatenate([docs[i] for i in batch]), bounds, labels[batch], rates, 0.05 / (1 + epoch))
        order = np.random.default_rng(epoch).permutation(order)


def _labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The word buckets of each labelled document, two bytes a word: doc_id, lang, ids, label, kept_out."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            ids, bounds = word_ids(batch["text"])
            ids = ids.astype("<u2")
            cells = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(cells, pa.binary())],
                                             ["doc_id", "lang", "ids"])

    texts = docs.select("doc_id", "lang", "text")
    texts = texts.mapInArrow(hashed, texts.drop("text").withColumn("ids", F.lit(b"")).schema)
    labels = labels.filter("label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    kept_out = F.pmod(F.xxhash64("doc_id", F.lit("kept out")), F.lit(KEPT_OUT)) == 0
    # Labels grow with the documents, so they aren't copied to every task, however few they are now.
    return stored(texts.join(labels.hint("merge"), "doc_id").withColumn("kept_out", kept_out), "toxicity-words")


def _documents_by_word(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many documents, and in how many toxic ones, each bucket occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for ids, label in zip(batch["ids"].to_pylist(), batch["label"].to_pylist()):
                present = np.unique(np.frombuffer(ids, "<u2"))
                found[0, present] += 1
                found[1, present] += label
        at = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, *found[:, at])], ["word", "rows", "toxic"])

    counts = rows.select("ids", "label").mapInArrow(count, "word long, rows long, toxic long")
    totals = counts.groupBy("word").agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")).toPandas()
    all_, toxic = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    all_[totals["word"]], toxic[totals["word"]] = totals["rows"], totals["toxic"]
    return all_, toxic


def _refined(first: Classifier, rows: DataFrame, parts: int) -> Classifier:
    """The mean of the models that each part of the documents makes of the first one.

    A word counts only where a part has learnt something about it.
    """
    start = first.numbers()
    shared = rows.sparkSession.sparkContext.broadcast(start)

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["ids", "label"])
        model = Classifier.of_numbers(shared.value)
        before = model.numbers()
        _fit(model, [np.frombuffer(x, "<u2").astype(np.int32) for x in part["ids"]], part["label"].to_numpy())
        moved = model.numbers() - before
        at = np.flatnonzero(moved.any(axis=1))
        return pd.DataFrame({"place": at, "moved": list(np.rint(moved[at] * UNIT).astype(np.int64))})

    dealt = rows.select("ids", "label", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).alias("part"))
    moved = dealt.groupBy("part").applyInPandas(learn, "place long, moved array<long>")
    sums = [F.sum(F.col("moved")[i]).alias(f"moved{i}") for i in range(DIMENSIONS)]
    total = moved.groupBy("place").agg(F.count("*").alias("n"), *sums).toPandas()
    change = total[[f"moved{i}" for i in range(DIMENSIONS)]].to_numpy(float)
    start[total["place"]] += change / UNIT / total["n"].to_numpy(float)[:, None]
    return Classifier.of_numbers(start)


def _set_thresholds(model: Classifier, kept: DataFrame) -> None:
    """Set the thresholds by the scores of all documents that were kept out of the training."""
    shared = kept.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "ids"):
            cells = batch["ids"].to_pylist()
            bounds = np.concatenate([[0], np.cumsum([len(x) // 2 for x in cells])])
            scores = shared.value.scores(np.frombuffer(b"".join(cells), "<u2").astype(np.int32), bounds)
            steps = pa.array(np.floor(scores * STEPS).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["label"], steps], ["lang", "label", "step"])

    scored = kept.select(F.coalesce("lang", F.lit("")).alias("lang"), "label", "ids").mapInArrow(
        score, "lang string, label int, step long")
    found = stored(scored.groupBy("lang", "step").agg(F.count("*").alias("rows"), F.sum("label").alias("toxic")),
                   "toxicity-scores")
    total = found.groupBy("step").agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")).toPandas()
    if total["rows"].sum() < MIN_LABELS:
        return
    model.threshold = _best_threshold(*[total[c].to_numpy() for c in ("step", "rows", "toxic")])
    spoken = found.groupBy("lang").agg(F.sum("rows").alias("n")).filter(F.col("n") >= MIN_LABELS).select("lang")
    for language, own in found.join(spoken, "lang").toPandas().groupby("lang"):
        model.thresholds[language] = _best_threshold(*[own[c].to_numpy() for c in ("step", "rows", "toxic")])


def _trained(rows: DataFrame, words_per_part: int) -> Classifier:
    size = rows.agg(F.count("*").alias("rows"), F.sum("label").alias("toxic"), F.sum(F.length("ids")).alias("bytes")).first()
    model = _first_model(size.rows, size.toxic or 0, *_documents_by_word(rows))
    return _refined(model, rows, 1 + size.bytes // (2 * words_per_part)) if size.rows else model


def train_on(docs: DataFrame, labels: DataFrame, words_per_part: int = WORDS_PER_PART) -> Classifier:
    """Train on all documents of `labels` (doc_id, label 0 or 1).

    The thresholds come from a model that hasn't seen the labels kept out for them; the model
    returned learns from those too.  A task learns from about `words_per_part` words at a time.
    The driver gathers sums by word and by score, never rows.  Rows with a null label are
    ignored; of repeated ids the larger label counts.
    """
    found = _labelled_words(docs, labels)
    first = _trained(found.filter("not kept_out"), words_per_part)
    _set_thresholds(first, found.filter("kept_out"))
    return replace(_trained(found, words_per_part), threshold=first.threshold, thresholds=first.thresholds)


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add toxicity (0 to 1) and is_toxic (over the threshold of the row's language) to `docs`.

    The score depends on the text alone.  Null and empty texts get the score of a text without
    words.  Columns that already have these names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("toxicity", "is_toxic")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            scores = shared.value.scores(*word_ids(batch["text"]))
            limits = np.array([shared.value.thresholds.get(x or "", shared.value.threshold)
                               for x in batch["lang"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()),
                                              pa.array(scores >= limits)], [*columns, "toxicity", "is_toxic"])

    kept = docs.select(*[F.col(f"`{c}`") for c in columns])
    return kept.mapInArrow(score, kept.withColumns({"toxicity": F.lit(0.0), "is_toxic": F.lit(True)}).schema)
