"""Operators on training data, on small made-up rows with odd ones among them, against brute force."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from receivo.llm import (approximate_search, exact_search, families, jobs, language_model, line_templates,
                         mixing, near_duplicates, packing, personal_data, repeated_text, toxicity)
from receivo.operators.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("aeiourstln"), draw.integers(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    long_ = prose(1, 300)
    rows = [prose(i, 40 + i) for i in range(10, 30)]
    rows += [long_, long_, long_ + " end", "New " + long_, prose(2, 30) + "\n" + long_[:700], None, "", " \n ", "one",
             "One", "two words", "aaaa" * 150, "é" * 300, prose(3, 9000)]
    out = [(i, text, ["en", None][i % 2], [None, "b", "a"][i % 3], None, 7, "x") for i, text in enumerate(rows)]
    return [*out, out[3], out[3]]       # a repeated row


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_source_mix(docs, texts, empty):
    rows, pieces = mixing.mix_sources(docs)
    taken = {r.row: r.n for r in pieces.groupBy("row").agg(F.sum("n_words").alias("n")).collect()}
    by_source = Counter()
    for r in rows.collect():
        assert taken.get(r.row, 0) <= 3 * r["size"]
        by_source[r.source, r.target, r.source_size] += taken.get(r.row, 0)
    assert sum(size for _, _, size in by_source) == sum(len(words(t[1])) for t in texts)
    assert all(abs(n - target) <= mixing.BLOCK_WORDS for (_, target, _), n in by_source.items())
    slots = pieces.groupBy("shard", "slot").agg(F.sum("n_words").alias("n")).toPandas()
    assert slots["n"].max() <= mixing.BLOCK_WORDS
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(empty)[1].count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_target_sizes_never_exceed_three_times_the_source():
    assert mixing.target_sizes([10, 100, 1000], [1, 2, 3]) == [30.0, 300.0, 780.0]
    assert mixing.target_sizes([], []) == [] and mixing.target_sizes([0, 0], [1, 2]) == [0.0, 0.0]


def test_permutation_hits_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 9)) == list(range(size))


@pytest.mark.parametrize("limit", [10**9, 0])
def test_shard_draws_add_up(monkeypatch, limit):
    monkeypatch.setattr(mixing, "NUMPY_DRAW_LIMIT", limit)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 10)
    quotas = np.array([7, 0, 50, 38])
    draws = [mixing.shard_draws(quotas, i, 10, 1) for i in range(10)]
    assert [d[1].sum() for d in draws] == [10] * 9 + [5]
    assert all((np.sum([d[1] for d in draws[:i]], axis=0) == draws[i][0]).all() for i in range(1, 10))


@pytest.mark.parametrize("marked,others,drawn", [(300, 700, 400), (5000, 5, 4000), (3 * 10**9, 10**10, 7 * 10**9)])
def test_draws_of_any_size_spread_as_they_should(marked, others, drawn):
    draw, total = np.random.default_rng(1), marked + others
    hits = [mixing._hits(marked, others, drawn, draw) for _ in range(4000)]
    spread = math.sqrt(drawn * marked / total * others / total * (total - drawn) / (total - 1))
    assert abs(np.mean(hits) - drawn * marked / total) < 0.08 * spread and 0.95 < np.std(hits) / spread < 1.05


def test_packing(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.offset + pieces.length
    assert (pieces.offset == ends.groupby(pieces.sequence_id).shift(1).fillna(0)).all() and ends.max() <= 4096
    assert (pieces.piece == 0).sum() == len(texts) and pieces.piece.max() > 0
    with open(path, encoding="utf-8") as file:
        cached, plain = packing.CachedTokenizer(file.read()), packing.Tokenizer.from_file(path)
    odd = ["It's  ΣΑΣ x y", "<|endoftext|>", "é é", "1234 a.b"]
    plain.encode_special_tokens = True
    assert [np.frombuffer(x, "<u4").tolist() for x in cached.ids(odd)] == [
        plain.encode(x, add_special_tokens=False).ids for x in odd]
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("kind,most", [("even", 1.01), ("like texts", 1), ("all long", 1), ("none", 1)])
def test_plan_uses_every_piece_once_and_fills_gaps(kind, most):
    draw = np.random.default_rng(4)
    counts = {"even": draw.integers(0, 9, 101), "none": np.zeros(101, int),
              "like texts": np.bincount(np.clip(draw.lognormal(2, 1, 20_000).astype(int) + 1, 1, 100), minlength=101),
              "all long": np.bincount(draw.integers(51, 101, 500), minlength=101)}[kind]
    counts[0] = 0
    plan, used = packing.plan_sequences(counts), Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] += times
    assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})
    least = max(math.ceil((counts * np.arange(101)).sum() / 100), counts[51:].sum())
    assert sum(times for _, times in plan) <= most * least


def test_recurring_lines(spark, empty):
    # Made-up pages that share a footer with a changing number, and one with a changing name.
    pages = [(i, f"{prose(i, 12)}\nPage {i} of the public archive\nPosted here today by {name} in our old public forum", i)
             for i, name in enumerate(["ann", "bob", "bob", "bob", "cat"])]
    pages += [(10, None, 0), (11, "", 0), (12, "short\nshort", 0)]
    cut = line_templates.drop_recurring_lines(spark.createDataFrame(pages, "doc_id long, text string, n_lines int"))
    got = {r.doc_id: (r.text, r.n_dropped) for r in cut.collect()}
    assert got[0] == (pages[0][1], 0)
    assert all(got[i] == (pages[i][1].split("\n")[0], 2) for i in range(1, 5))
    assert got[10] == (None, 0) and got[11] == ("", 0) and got[12] == ("short\nshort", 0)
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_codes_and_spacing_are_variable(spark):
    pages = [(i, f"{prose(80 + i, 12)}\nsession {code} closed by{gap}the night shift") for i, (code, gap) in enumerate(
        [("7f3a-b2", " "), ("a90", "  "), ("c4", "\t"), ("00d1ee", " ")])]
    cut = line_templates.drop_recurring_lines(spark.createDataFrame(pages, "doc_id long, text string"))
    assert {r.doc_id: r.n_dropped for r in cut.collect()} == {0: 0, 1: 1, 2: 1, 3: 1}


def test_near_copies_stay_whole_for_later_stages(spark):
    lines = [prose(90 + i, 20) for i in range(10)]
    near = "\n".join([*lines[:9], prose(120, 20)])
    footer = "\n".join([*(prose(130 + i, 20) for i in range(9)), lines[0]])
    docs = spark.createDataFrame(list(enumerate(["\n".join(lines), near, near + "\n" + prose(121, 3), footer])),
                                 "doc_id long, text string")
    cut = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs, least_own=0.75).collect()}
    assert [cut[i].n_dropped for i in range(4)] == [0, 0, 0, 1] and cut[1].text == near
    kept = near_duplicates.keep_one_of_each(line_templates.drop_recurring_lines(docs, least_own=0.75))
    assert {r.doc_id for r in kept.collect()} == {0, 3}


def test_long_lines_recur_from_two_documents_on(spark):
    long_, short = prose(50, 51), prose(51, 50)
    pages = [(i, f"{prose(60 + i, 12)}\n{long_}\n{short}") for i in range(2)]
    cut = line_templates.drop_recurring_lines(spark.createDataFrame(pages, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {0: pages[0][1], 1: f"{prose(61, 12)}\n{short}"}


def test_personal_data(docs, texts, empty):
    # Made-up personal data.
    text = "é ann.b@mail.example.com 10.0.0.256 10.0.0.25 +1 (555) 010-9999 or 4111 1111-1111 1111 password=ab12cd34 x"
    found = {kind: [text[a:b] for a, b in spans] for kind, spans in personal_data.find_spans(text).items() if spans}
    assert found == {"email": ["ann.b@mail.example.com"], "ip": ["10.0.0.25"], "phone": ["+1 (555) 010-9999"],
                     "card": ["4111 1111-1111 1111"], "account": ["ab12cd34"]}
    assert "ann" not in personal_data.masked(text)
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(texts) and not any(r.spans for r in rows)
    assert personal_data.find_personal_data(empty).count() == 0


def test_long_secrets_are_covered_whole():
    # Made-up keys.
    key = "0123456789abcdef" * 8
    grouped = "-".join(["AB12", "CD34", "FADE", "7Q8R"] * 8)
    for secret in (key, grouped):
        assert personal_data.masked(f"my secret: {secret}, kept") == "my secret: [account], kept"
    capitals = "TOKEN 12345 " + "WORDS IN CAPITALS " * 20
    (start, end), = personal_data.find_spans(capitals)["account"]
    assert end - start < 100


def test_language_model(docs, texts, empty):
    got = language_model.score_texts(docs.select("doc_id", "text"), docs.filter("doc_id % 2 = 0")).collect()
    counts = Counter(w for t in texts if t[0] % 2 == 0 for w in [*words(t[1]), None])
    total, distinct = sum(counts.values()), len(counts)
    wanted = Counter()
    for doc_id, text, *_ in texts:
        tokens = [*words(text), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        wanted[doc_id, len(tokens), sum(counts[w] > 0 for w in tokens), round(base, 3)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == wanted
    assert all(r.score < 0 and r.train_tokens == total for r in got)
    assert language_model.score_texts(empty, empty).count() == 0
    assert {r.n_known for r in language_model.score_texts(docs, empty).collect()} == {0}


@pytest.mark.parametrize("room", [0, 1500])
def test_language_model_counts_what_the_filter_has_no_room_for(spark, docs, texts, monkeypatch, room):
    monkeypatch.setattr(language_model, "MAX_FILTER_BYTES", room)
    monkeypatch.setattr(language_model, "LOOKUP_BYTES", 1000)
    training = [[None, *words(t[1]), None] for t in texts if t[0] % 2 == 0]
    single = Counter(w for t in training for w in t[1:])
    pairs = Counter(pair for t in training for pair in zip(t, t[1:]))
    norm = sum(single.values()) + 0.1 * (len(single) + 1)

    def least(n: int) -> float:
        return 2 ** (n.bit_length() - 1) if n else 0

    wanted = {}
    for doc_id, text, *_ in texts:
        tokens, wanted[doc_id] = [None, *words(text), None], 0
        for before, word in zip(tokens, tokens[1:]):
            alone, of = (single[word] + 0.1) / norm, single[before]
            wanted[doc_id] += math.log10(0.4 * least(pairs[before, word]) / of + 0.6 * alone if of else alone)
    got = language_model.score_texts(docs.select("doc_id", "text"), docs.filter("doc_id % 2 = 0")).collect()
    assert len(got) == len(texts)
    # An empty filter finds nothing by mistake; one in use takes a few entries for more frequent ones.
    assert all(math.isclose(r.score, wanted[r.doc_id], rel_tol=0.03 if room else 1e-6) for r in got)


@pytest.mark.parametrize("frequent", [1 << 17, 3])
def test_probabilities_add_up_to_at_most_one(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "MAX_FREQUENT", frequent)
    vocabulary = [f"w{i}" for i in range(60)]
    training = [(w,) for i, w in enumerate(vocabulary) for _ in range(1 + i * i % 17)] + [("",)] * 3
    # All texts of one word, and the empty one, with words that are no part of the training.
    texts = [(w,) for w in ["", *vocabulary, "unseen"]]
    scores = language_model.score_texts(spark.createDataFrame(texts, "text string"),
                                        spark.createDataFrame(training, "text string")).collect()
    assert 0.4 < sum(10 ** r.score for r in scores) <= 1


@pytest.mark.parametrize("group", [2000, 5])
def test_near_duplicates(docs, texts, empty, group, monkeypatch):
    monkeypatch.setattr(families, "GROUP_SETS", group)
    monkeypatch.setattr(families, "HUBS", 1)
    sets = {}
    for doc_id, text, *_ in texts:
        w = words(text)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.n_shingles, r["first"].doc_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in root if root[i] == i)
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_near_duplicates_without_doc_id(spark, tmp_path):
    copied, near, unnamed = prose(40, 60), prose(41, 60), prose(42, 60)
    rows = [(None, copied), (5, copied), (4, copied), (None, near), (7, near + " end"), (None, unnamed),
            (None, unnamed + " end"), (None, "one of its kind"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()}
    rest = {(4, copied), (7, near + " end"), (None, "one of its kind"), (None, None)}
    assert kept in (rest | {(None, unnamed)}, rest | {(None, unnamed + " end")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.near_duplicates_job(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(kept)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (7, 7)], "x long, y long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (60, 50)}


def test_repeated_text(docs, texts, empty):
    data = [(t[0], (t[1] or "").encode()) for t in texts]
    seen = Counter(b[i:i + 200] for _, b in data for i in range(len(b) - 199))
    wanted = Counter()
    for doc_id, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        wanted[doc_id, len(b), sum(gone), spans, bytes(x for x, y in zip(b, gone) if not y)] += 1
    got = repeated_text.remove_repeated(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == wanted
    assert repeated_text.remove_repeated(empty).count() == 0


def test_merging_front_coded_runs_sorts():
    draw = np.random.default_rng(8)
    runs = [sorted(bytes(draw.integers(97, 99, draw.integers(0, 9), dtype=np.uint8)) for _ in range(n)) for n in (30, 0, 7)]
    coded = [repeated_text._decoded(*repeated_text.front_coded(run)) for run in runs]
    merged = list(repeated_text.merge_runs(coded))
    strings = [s for _, _, s in merged]
    assert strings == sorted(s for run in runs for s in run)
    assert [n for _, n, _ in merged] == [repeated_text.shared_prefix(a, b) for a, b in zip([b"", *strings], strings)]


@pytest.fixture(scope="module")
def points() -> dict[int, list]:
    draw = np.random.default_rng(2)
    found = {i: draw.integers(-50, 50, 6).tolist() for i in range(400)}
    return found | {400: found[20], 401: found[20], 402: [0] * 6}


def test_exact_search(spark, points):
    data = spark.createDataFrame([*points.items(), (900, None), (920, []), (940, [1, None])], "vec_id long, vector array<long>")
    got = {tuple(r) for r in exact_search.largest_products(data.filter("vec_id % 20 = 0"), data, 5).collect()}
    wanted = set()
    for q in (i for i in points if i % 20 == 0):
        best = sorted((-int(np.dot(points[q], v)), i) for i, v in points.items() if i != q)[:5]
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == wanted
    assert exact_search.largest_products(data.filter("false"), data, 5).count() == 0
    assert exact_search.largest_products(data, data.filter("vec_id = 1"), 5).count() == len(points) - 1


def test_approximate_search(spark, points):
    odd = [(900, None), (920, [math.nan] * 6), (940, [1.0, None]), (960, [])]
    data = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in points.items()] + odd, "vec_id long, vector array<double>")
    got = {(r.query_id, r.vec_id): r.score for r in approximate_search.nearest(data.filter("vec_id % 20 = 0"), data, 5).collect()}
    wanted = {}
    for q in (i for i in points if i % 20 == 0):
        best = sorted((math.dist(points[q], v), i) for i, v in points.items() if i not in (q, 402))[:5]
        wanted |= {(q, i): score for score, i in best}
    shared = got.keys() & wanted.keys()
    assert len(shared) >= 0.9 * len(wanted) == 0.9 * len(got)
    assert all(math.isclose(got[k], wanted[k], abs_tol=1e-9) for k in shared)
    assert approximate_search.nearest(data, data.filter("false"), 5).count() == 0


def test_toxicity(spark, docs, texts, empty):
    # Made-up labels: the word "zzgrr" marks a toxic text.
    rows = [(i, prose(i, 30) + (" zzgrr, " if i % 4 == 0 else " ") + prose(-i % 1000, 20), "en", int(i % 4 == 0))
            for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    model = toxicity.train_on(labelled.drop("label"), labelled.filter("doc_id % 5 != 0").select("doc_id", "label"))
    scored = toxicity.score_toxicity(labelled.filter("doc_id % 5 = 0"), model).collect()
    assert sum(r.is_toxic == bool(r.label) for r in scored) >= 0.95 * len(scored)
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == len(texts) and all(0 <= r.toxicity <= 1 for r in odd)
    untrained = toxicity.train_on(empty, spark.createDataFrame([], "doc_id long, label int"))
    assert toxicity.score_toxicity(empty, untrained).count() == 0


def test_toxicity_learns_from_every_label(spark):
    # Made-up labels: "zzgrr" marks a toxic text, and only the last documents by a hash of their ids have it.
    rows = spark.range(21_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.row_number().over(
        Window.orderBy(F.xxhash64("id"), "id")).alias("place"))
    rows = rows.withColumn("label", (F.col("place") > 20_000).cast("int")).withColumn("text", F.concat_ws(
        " ", F.lit("some words"), F.hex("doc_id"), F.when(F.col("label") == 1, "zzgrr")))
    asked = spark.createDataFrame([(1, "en", "some words zzgrr"), (2, "en", "some words")], "doc_id long, lang string, text string")
    for size in ({}, {"words_per_part": 20_000}):
        model = toxicity.train_on(rows.drop("label"), rows.select("doc_id", "label"), **size)
        bad, good = toxicity.score_toxicity(asked, model).orderBy("doc_id").collect()
        assert bad.toxicity > 0.5 > good.toxicity and bad.is_toxic and not good.is_toxic


def test_cached_ids_equal_those_of_whole_texts():
    # Texts made up for the test, with control characters, combining marks and odd spaces.
    texts = ["", " ", "It's don't \x01 a\x01b \x01\x01", "e\u0301 \u0301x a\u00a0b\u2003c\x1cd\x85e", "<|endoftext|> x",
             "日本語 مرحبا 🙂🙂 12,5!?", "Same same SAME same", "\x00\x01\x02 \x01."]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        cached = packing.CachedTokenizer(file.read())
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in cached.ids(texts)]
        assert found == [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_letters_are_encoded_once_however_a_word_is_written(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        cached = packing.CachedTokenizer(file.read())
    whole, full, encoded = Tokenizer.from_file(path), cached._encoded, []
    monkeypatch.setattr(cached, "_encoded", lambda text: encoded.append(text) or full(text))
    latin = [chr(n) for n in range(0xC0, 0x180)]
    texts = ["Straße, STRASSE! straße... (sic) l'été D'accord,' it's' 'll x'S", *latin,
             *[f"Ab{a}{b}c?!" for a, b in zip(latin, latin[7:])]]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in cached.ids(texts)]
    assert found == [whole.encode(text, add_special_tokens=False).ids for text in texts]
    encoded.clear()
    list(cached.ids(["Rivière rivière, RIVIÈRE. River river; RIVER!"]))
    assert not any(character.isalpha() for text in encoded for character in text.decode())


def test_each_distinct_key_is_looked_up_once(monkeypatch):
    filter_, asked = language_model.CountFilter(np.full(16, 255, np.uint8), np.array([0, 128]), 2), []
    full = language_model.CountFilter.levels
    monkeypatch.setattr(language_model.CountFilter, "levels", lambda self, keys: asked.append(keys) or full(self, keys))
    tokens = language_model._tokens(pa.array(["a b a b a b", "a b", None]))
    keys, levels = language_model._looked_up(filter_, tokens)
    assert len(keys) == len(levels) == 2 * len(tokens.hash)
    assert sum(map(len, asked)) == len(set(keys.tolist()))


def test_texts_are_shuffled_once_to_drop_near_copies(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (2, "a b c d e f", "z"),
                                  (None, "g h i j k l", "x"), (None, "g h i j k l", "y"), (3, None, "x")],
                                 "doc_id long, text string, note string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_duplicates.keep_one_of_each(docs)
        plan = spark._jvm.PythonSQLUtils.explainString(kept._jdf.queryExecution(), "formatted")
        ids = Counter(r.doc_id for r in kept.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("note#" in columns for columns in shuffles) == 1
    assert ids == {1: 1, None: 1, 3: 1}
