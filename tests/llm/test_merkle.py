"""The manifest against a plain rebuild of every tree and proof."""

import hashlib

from pyspark.sql import functions as F

from receivo.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each node its neighbours before and after, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i // 3 * 3
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], ways


def expected(rows: list[tuple]) -> set[tuple]:
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        by_source.setdefault(row[1], []).append(row)
    tops = {source: tree([leaf(*r[:5]) for r in found]) for source, found in by_source.items()}
    root, above = tree([top for top, _ in tops.values()])
    out = []
    for (source, found), outer in zip(by_source.items(), above):
        subroot, ways = tops[source]
        for row, way in zip(found, ways):
            got = row[4].replace("\n", "") if row[4] else row[4]
            node = leaf(*row[:4], got)
            for before, after in way + outer:
                node = h(before, node, after)
            out.append((row[0], leaf(*row[:5]), subroot, root, h(*(x for pair in way + outer for x in pair)), node,
                        node == root))
    return sorted(out, key=str)


def test_manifest(spark):
    rows = [(i * 7 % 1000, [None, "b", "a", "é", "hot"][min(i % 9, 4)], None if i % 4 else "en", i if i % 5 else None,
             [None, "", "one\nline", f"text {i}", "\n"][i % 5], i) for i in range(331)]
    rows += [(None, "b", None, None, "no id", 0), (2**62 + 1, "lone", None, None, "x" * 100_000, 0)]
    rows += [rows[8]] * 2                                                # repeated rows
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    received = F.replace("text", F.lit("\n"), F.lit(""))
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    want = expected(rows)
    assert any(r[-1] for r in want) and not all(r[-1] for r in want)
    # Trees that fit in one block, and trees of several passes.
    for levels in (8, 1, 2):
        found = merkle.prove_rows(docs, received, levels).select(*names).collect()
        assert sorted(map(tuple, found), key=str) == want


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(5, None, None, None, None, 0)], SCHEMA)
    row = merkle.prove_rows(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(5, None, None, None, None)
    assert row.proof_sha256 == h() and row.verified
    assert merkle.prove_rows(docs.limit(0)).count() == 0
