"""The similarity join against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from receivo.llm import families, similar_sets


def corpus() -> list[tuple]:
    """Made-up texts: near copies in chains, quoted passages, repeated rows, short and empty ones."""
    draw = np.random.default_rng(5)
    pool = np.array(["".join(draw.choice(list("abcdefgh"), 5)) for _ in range(3_000)])
    quoted = list(draw.choice(pool, 60))
    rows = []
    for _ in range(40):
        base = list(draw.choice(pool, draw.integers(8, 300)))
        rows.append(base)
        for _ in range(draw.integers(0, 6)):
            base = list(base)
            for at in draw.integers(0, len(base), max(1, len(base) // 60)):
                base[at] = draw.choice(pool)
            rows.append(base)
        rows.append(quoted[:draw.integers(30, 60)] + list(draw.choice(pool, draw.integers(1, 40))))
    texts = [" ".join(words) for words in rows] + [None, "", " \n", "one", "ONE", "two words", "a b c d e " * 4_000]
    return [(3 * i, text) for i, text in enumerate(texts)] + [(3, " ".join(rows[1]))] * 3


def test_bounds_hold_for_every_pair():
    draw = np.random.default_rng(2)
    base = draw.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[:n], draw.integers(0, 2**63, m).astype(np.uint64)]))
            for n, m in zip(draw.integers(1, 400, 90), draw.integers(0, 60, 90))]
    group = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                group[group == group[j]] = group[i]
    found = similar_sets.SignatureTree(sets).groups()
    assert len(set(zip(group, found))) == len(set(group)) == len(set(found)) < len(sets)


@pytest.mark.parametrize("size", [2_000, 6])
def test_join(spark, size, monkeypatch):
    monkeypatch.setattr(families, "GROUP_SETS", size)
    monkeypatch.setattr(families, "HUBS", 1)
    rows = corpus()
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, set_id string, family int")
    found = similar_sets.join_similar(docs.repartition(3)).collect()
    assert len(found) == len(rows) and len(links) > 50
    assert {(r.doc_id, r.n_shingles, r["first"].doc_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert similar_sets.join_similar(docs.limit(0)).count() == 0


def test_shingles_of_one_text_are_known_when_every_cell_is_in_use(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "TABLE_BITS", 16)
    copied, own = (" ".join(f"{letter}{i}" for i in range(n)) for letter, n in (("c", 200_000), ("o", 10_000)))
    texts = spark.createDataFrame([(copied,), (copied,), (own,)], "text string")
    rarity = similar_sets.count_shingles(texts, 410_000)
    hashes = families.shingle_sets(pa.array([own]))[0]
    counted = hashes[hashes < 2**63]
    assert (rarity.levels(counted) == 0).mean() > 0.8
    repeated = families.shingle_sets(pa.array([copied]))[0]
    assert (rarity.levels(repeated) > 0).all()
