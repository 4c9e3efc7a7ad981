"""The queries on a small folder of tables against plain versions of what they promise."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from receivo.llm import jobs, line_templates
from tests.llm.test_merkle import expected

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"
# Pieces of made-up text that often meet to form addresses, numbers and near misses.
PIECES = ["ann", "b.c", "@", ".", "mail", "example.org", "10", "0", "255", "256", ".1", "4111 1111 1111 1111", "-", " ",
          "+1", "+49 (30) 1234567", "(", ")", "5", "é", "\n", "x@y.z", "10.0.0.1", "00123456789"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = np.random.default_rng(11)
    vocabulary = ["".join(draw.choice(list("aeiourstln"), draw.integers(2, 8))) for _ in range(300)]
    texts = ["".join(draw.choice(PIECES, draw.integers(1, 60))) for _ in range(150)]
    texts += [" ".join(draw.choice(vocabulary, n)) + "\n" for n in draw.integers(1, 150, 100)]
    texts += [texts[200] + texts[201] + texts[202], texts[200] + texts[201], None, "", " \n", " ".join(vocabulary * 30)]
    return [(i, [None, "b", "a", "c"][i % 4], ["en", None][i % 2], None, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(row[0], int(row[0] % 3 == 0)) for row in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def remainder(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, folder, rows):
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) <= 255 for n in x.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15)}
    got, seen = {r.doc_id: r for r in jobs.personal_data_job(spark, folder).collect()}, Counter()
    for doc_id, *_, text in rows:
        spans = []
        for kind, (pattern, valid) in rules.items():
            found = [m.span() for m in re.finditer(pattern, text or "") if valid(m[0])]
            assert got[doc_id][f"n_{kind}"] == len(found)
            spans += [f"{kind}:{start}:{end}" for start, end in found]
            seen[kind] += len(found)
        assert got[doc_id].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[doc_id].spans.split(","))
    assert len(got) == len(rows) and all(seen[kind] > 5 for kind in rules)


def test_source_mix(spark, folder, rows):
    found = jobs.source_mix_job(spark, folder).collect()
    sizes = {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[-1] or "")) for row in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes and len(found) == len(rows)
    taken, shares = Counter(), {}
    for r in found:
        assert r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        shares[r.source] = (r.source_size, r.target)
    for source, (size, target) in shares.items():
        assert size == sum(sizes[row[0]] for row in rows if row[1] == source)
        assert abs(taken[source] - target) <= 64
    assert math.isclose(sum(target for _, target in shares.values()), sum(sizes.values()))
    assert sorted(found, key=str) == sorted(jobs.source_mix_job(spark, folder).collect(), key=str)


def test_sequence_packing(spark, folder, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, places = defaultdict(list), defaultdict(list)
    for r in jobs.sequence_packing_job(spark, folder).collect():
        found[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, *_, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted(found[doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (i, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
            for i, at in enumerate(range(0, len(ids), 4096))]
    for filled in places.values():
        filled.sort()
        assert [offset for offset, _ in filled] == [sum(n for _, n in filled[:i]) for i in range(len(filled))]
    total = sum(n for filled in places.values() for _, n in filled)
    assert all(sum(n for _, n in filled) <= 4096 for filled in places.values()) and len(places) <= -(-total // 4096) + 1


def test_language_model(spark, folder, rows):
    def tokens(text: str | None) -> list[bytes | None]:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(t for row in rows if remainder(row[0], 10) for t in tokens(row[-1]))
    total, norm = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    got = {r.doc_id: r for r in jobs.language_model_job(spark, folder).collect()}
    for doc_id, *_, text in rows:
        found, own = got[doc_id], tokens(text)
        assert (found.held_out, found.n_tokens, found.n_known, found.train_tokens) == (
            not remainder(doc_id, 10), len(own), sum(t in counts for t in own), total)
        assert math.isclose(found.base_score, sum(math.log10((counts[t] + 0.1) / norm) for t in own), rel_tol=1e-9)


def test_repeated_text(spark, folder, rows):
    data = {row[0]: (row[-1] or "").encode() for row in rows}
    seen = Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    got = {r.doc_id: r for r in jobs.repeated_text_job(spark, folder).collect()}
    for doc_id, b in data.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(x for x, cut in zip(b, gone) if not cut)
        assert (got[doc_id].n_bytes, got[doc_id].n_removed, got[doc_id].kept_sha256) == (
            len(b), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_manifest(spark, folder, rows):
    whole = {r[0]: r for r in expected([(i, source, lang, n, text, 0) for i, source, lang, n, text in rows])}
    for r in jobs.manifest_job(spark, folder).collect():
        want = whole[r.doc_id]
        intact = remainder(r.doc_id, 2) == 1
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[1:5]
        assert (r.folded_root, r.verified) == ((want[3], True) if intact else want[5:7])


def test_toxicity(spark, folder, rows):
    found = jobs.toxicity_job(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == [row[0] for row in rows]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out == (not remainder(r.doc_id, 5))
               for r in found)


def plainly_cut(texts: dict[int, str]) -> dict[int, str]:
    """Texts without recurring lines, by the rules of the templates, one line after the other."""
    lines = []
    for doc_id, text in texts.items():
        for at, line in enumerate(text.split("\n")):
            words = ["#" if re.search("[0-9]", w) else w for w in line.split()]
            if len(words) >= line_templates.MIN_WORDS:
                lines.append((doc_id, at, tuple(words)))
    leaves = defaultdict(Counter)
    for *_, words in lines:
        leaves[len(words), words[:3]][words] += 1

    def template(words: tuple) -> tuple:
        leaf, same = leaves[len(words), words[:3]], 0
        for at in range(3, len(words)):
            agree = sum(n for other, n in leaf.items() if other[at] == words[at])
            same += 2 * agree > sum(leaf.values())
        return (len(words), words[:3]) if same >= line_templates.AGREEMENT * (len(words) - 3) else words

    documents = defaultdict(set)
    for doc_id, _, words in lines:
        documents[template(words)].add(doc_id)
    gone = defaultdict(set)
    for doc_id, at, words in lines:
        having = documents[template(words)]
        if len(having) >= (2 if len(words) > line_templates.LONG_WORDS else line_templates.MIN_DOCUMENTS) and doc_id != min(having):
            gone[doc_id].add(at)
    return {i: "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone[i]) for i, text in texts.items()}


def test_line_dedup(spark, tmp_path):
    draw = np.random.default_rng(5)

    def line() -> str:
        # Few words and lengths, so that lines often share their leaf and sometimes their template.
        size = int(draw.choice([1, 2, 3, 5, 8, 8, 8, 60]))
        usual = ["the", "page", "of", "our", "old", "forum", "is", "here"] * 8
        return " ".join(str(draw.choice(["x7", "12", "new", "day"])) if draw.random() < 0.12 else w for w in usual[:size])

    texts = {i: "\n".join(line() for _ in range(draw.integers(0, 4))) for i in range(60)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in jobs.line_dedup_job(spark, str(tmp_path)).collect()}
    want = plainly_cut(texts)
    assert got == want and want != texts
