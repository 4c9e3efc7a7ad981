"""Phrases against plain counting of every run of words."""

import re
from collections import Counter, defaultdict

import numpy as np

from receivo.llm import bitmaps, phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple], top: int, least: int) -> list[tuple]:
    runs, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, 5):
                runs[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in runs.items():
        chosen = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:i + size] for p in chosen for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * f[p] >= 80 * f[p[i:i + size]]}
        scored = []
        for p in set(chosen) - inside:
            score, cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def corpus() -> list[tuple]:
    """Made-up texts in which some words always follow each other."""
    draw = np.random.default_rng(8)
    words = ["São", "paulo", "NEW", "york", "city", "é", "É", "a", "b", "c", "x-y", " z"]
    rows = []
    for i in range(300):
        chosen = draw.choice(words, draw.integers(0, 60), p=np.array([4, 4, 3, 3, 3, 1, 1, 5, 5, 5, 1, 1]) / 36)
        text = "".join(w + draw.choice([" ", "\t ", ". ", "\n", "!", " "], p=[.7, .1, .05, .05, .05, .05]) for w in chosen)
        rows.append((text.replace("NEW", "new york city"), ["en", None, "und", "pt"][i % 4]))
    return rows + [rows[3]] * 5 + [(None, "en"), ("", None), ("...", "xx"), ("a b " * 5_000, "pt"), ("w" * 100_000, "en")]


def test_collocations(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*row, 1, "-") for row in rows], "text string, lang string, id int, word string")
    for top, least in ((2_000, 5), (7, 3), (3, 30)):
        found = phrases.collocations(docs.repartition(4), top, least).collect()
        assert sorted(map(tuple, found)) == expected(rows, top, least) != []
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_many_buckets_and_a_full_bitmap(spark, monkeypatch):
    rows = corpus()
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 100)
    monkeypatch.setattr(bitmaps, "MOST_BITS", 10)
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), 50, 4).collect()
    assert sorted(map(tuple, found)) == expected(rows, 50, 4)


def test_merging_adds_up_equal_entries():
    def stripes(*entries):
        return phrases.Stripes(*(np.array(x, t) for x, t in zip(zip(*entries), (np.uint64, np.uint64, np.int64))))
    first, second = stripes((1, 5, 2), (1, 6, 1)), stripes((2, 5, 4), (1, 5, 1))
    both = phrases.Stripes.merged([first, second])
    assert sorted(zip(*map(list, (both.prefix, both.word, both.count)))) == [(1, 5, 3), (1, 6, 1), (2, 5, 4)]
    blocks = both.blocks(3).to_pylist()
    again = phrases.Stripes.merged([phrases.Stripes.unpacked(*list(b.values())[1:]) for b in blocks])
    assert sorted(again.count) == [1, 3, 4]
