"""A manifest that proves each row of a dataset: one hash tree per source, and one over all of them.

Each row is a leaf, the hash of its fields.  Within a source, leaves follow the row ids, and every
three neighbours are hashed into a parent until one node is left.  The nodes of all sources form
one more tree, whose top stands for the whole dataset.  A row's proof is the hashes beside its way
to the top: whoever has the row and its proof can recompute the top without any other row.

Trees are cut into blocks that span some levels.  A first pass sends up only the top of each block,
so a tree of any size shrinks by the size of a block per pass.  On the way back, each block's rows meet the
nodes outside the block that their proofs need, in one cogroup, and get their whole proofs there.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from receivo.session import stored

FANOUT = 3
BLOCK_LEVELS = 8                 # levels in a block, which thus has 6,561 nodes below its top
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, place long, total long, digest string"
WAY = "tree long, place long, top string, before array<string>, after array<string>"


def digest(*parts: str) -> str:
    """Hash of the parts put end to end, as lowercase hex."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """A leaf: each value as its UTF-8 length, a colon and the value, or a dash if it is null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, values)), 256)


def _reduced(nodes: list[str], total: int, block_levels: int) -> list[list[str]]:
    """The nodes of a block, level by level up to its top, in a tree of `total` nodes.

    A block that is only a part of its tree always has `block_levels` levels above its nodes, even
    where a few nodes are left over at the end of the tree.
    """
    levels = [nodes]
    is_whole_tree = total <= FANOUT ** block_levels
    while len(levels[-1]) > 1 if is_whole_tree else len(levels) <= block_levels:
        below = levels[-1]
        levels.append([digest(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _ways(levels: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """For each lowest node, the neighbours before and after its way up, one string per level."""
    ways = []
    for place in range(len(levels[0])):
        before, after = [], []
        for level in levels[:-1]:
            start = place - place % FANOUT
            before.append("".join(level[start:place]))
            after.append("".join(level[place + 1:start + FANOUT]))
            place //= FANOUT
        ways.append((before, after))
    return ways


def _block_top(block_levels: int, nodes: pd.DataFrame) -> pd.DataFrame:
    size = FANOUT ** block_levels
    nodes = nodes.sort_values("place")
    tree, place, total = (int(nodes[c].iloc[0]) for c in ("tree", "place", "total"))
    top = _reduced(list(nodes["digest"]), total, block_levels)[-1][0]
    return pd.DataFrame({"tree": [tree], "place": [place // size], "total": [-(-total // size)], "digest": [top]})


def _block_ways(block_levels: int, nodes: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    """Ways within a block, continued by the one that leads from its top to the top of the tree."""
    nodes = nodes.sort_values("place")
    outer = outside.iloc[0]
    ways = _ways(_reduced(list(nodes["digest"]), nodes["total"].iloc[0], block_levels))
    return pd.DataFrame({
        "tree": nodes["tree"].to_numpy(), "place": nodes["place"].to_numpy(), "top": outer["top"],
        "before": [[*before, *outer["before"]] for before, _ in ways],
        "after": [[*after, *outer["after"]] for _, after in ways]})


def _block_proofs(block_levels: int, rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    """Finish a block of leaves: reduce it, join the outer part of the proofs, and fold what was received."""
    rows = rows.sort_values("place")
    outer = outside.iloc[0]
    proofs, folded = [], []
    ways = _ways(_reduced(list(rows["leaf"]), rows["total"].iloc[0], block_levels))
    for node, (before, after) in zip(rows["received_leaf"], ways):
        before, after = [*before, *outer["before"]], [*after, *outer["after"]]
        proofs.append(digest(*(part for level in zip(before, after) for part in level)))
        for left, right in zip(before, after):
            node = digest(left, node, right)
        folded.append(node)
    return pd.DataFrame({
        "row_no": rows["row_no"].to_numpy(), "doc_id": rows["doc_id"].to_numpy(), "leaf": rows["leaf"].to_numpy(),
        "subroot": outer["subroot"], "root": outer["top"], "proof_sha256": proofs, "folded_root": folded})


def _in_blocks(nodes: DataFrame, block_levels: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** block_levels)).groupBy("tree", "block")


def _tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    tops = _in_blocks(nodes, block_levels).applyInPandas(lambda block: _block_top(block_levels, block), NODE)
    return stored(tops, "merkle-tops")


def _ways_to_top(nodes: DataFrame, largest: int, block_levels: int) -> DataFrame:
    """The way from each node (tree, place, total, digest) to the top of its tree (WAY).

    `largest` is the number of nodes in the largest tree.  Each pass leaves one node for each block.
    """
    if largest <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", F.col("digest").alias("top"), none.alias("before"), none.alias("after"))
    outside = _ways_to_top(_tops(nodes, block_levels), -(-largest // FANOUT ** block_levels), block_levels)
    return _in_blocks(nodes, block_levels).cogroup(outside.groupBy("tree", "place")).applyInPandas(
        lambda block, above: _block_ways(block_levels, block, above), WAY)


@dataclass
class _Places:
    """Leaves with the number of their tree, and their place and the number of leaves in it."""

    leaves: DataFrame
    trees: int
    largest: int


def _placed(leaves: DataFrame) -> _Places:
    """Number the sources in order, and the leaves of each in order of doc_id.

    Leaves are spread over ranges of (source, doc_id).  The number of the range is written beside
    each leaf, so later counts rest on stored values.  Only counts per range and source are added
    up in order, and a source that holds most rows is spread over many ranges.
    """
    order = ["source", "doc_id", "leaf", "row_no"]
    ranged = stored(leaves.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "merkle-leaves")
    source = Window.partitionBy("source")
    counts = ranged.groupBy("range", "source").agg(F.count("*").alias("n")).select(
        "range", "source", (F.sum("n").over(source.orderBy("range")) - F.col("n")).alias("earlier"),
        F.sum("n").over(source).alias("total"), (F.min("range").over(source) == F.col("range")).alias("starts"))
    # One row per range.
    ranges = counts.groupBy("range").agg(F.count_if("starts").alias("n")).select(
        F.col("range").alias("at"), (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("trees_before"))
    first = counts.filter("starts").join(ranges, F.col("range") == F.col("at")).select(
        F.col("source").alias("name"), (F.col("trees_before") - 1 + F.row_number().over(
            Window.partitionBy("range").orderBy("source"))).cast("long").alias("tree"))
    counts = stored(counts.join(first, F.col("source").eqNullSafe(F.col("name")))
                    .select(F.col("range").alias("at"), "name", "earlier", "total", "tree"), "merkle-counts")
    inside = F.row_number().over(Window.partitionBy("range", "source").orderBy("doc_id", "leaf", "row_no"))
    placed = ranged.withColumn("inside", inside).join(
        counts, (F.col("range") == F.col("at")) & F.col("source").eqNullSafe(F.col("name"))).select(
        "row_no", "doc_id", "leaf", "received_leaf", "tree", (F.col("earlier") + F.col("inside") - 1).alias("place"),
        "total")
    most = counts.agg(F.count_distinct("tree"), F.max("total")).first()
    return _Places(stored(placed, "merkle-placed"), most[0], most[1] or 0)


def prove_rows(docs: DataFrame, received_text: Column | None = None,
               block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of `docs`: for each row its leaf, its source's top, the dataset's top and its proof.

    `received_text` is the text as someone else got it, by default the text itself.  Its leaf is
    folded with the row's proof; `verified` says whether this gives the dataset's top.

    Trees are reduced in blocks of `block_levels` levels, which doesn't change the result.

    `docs` has doc_id, source, lang, n_chars and text, null or not; other columns are ignored.
    Rows without a source are one more source, which comes first.  Rows without a doc_id come first
    in theirs.  Repeated rows are separate leaves, side by side, with equal leaves but proofs of
    their own.  Returns row_no, which tells repeated rows apart, doc_id, leaf, subroot, root,
    proof_sha256 (the hash of all neighbours on the way, from left to right and from the leaf up),
    folded_root and verified.  An empty table has no rows in its manifest.
    """
    fields = [F.col(name) for name in FIELDS]
    received = F.col("text") if received_text is None else received_text
    leaves = stored(docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long").alias("doc_id"), "source",
        row_digest(*fields).alias("leaf"), row_digest(*fields[:-1], received).alias("received_leaf")), "merkle-rows")
    places = _placed(leaves)
    leaves = places.leaves.withColumn("doc_id", F.col("doc_id").cast("string"))     # pandas has no nullable long
    tops = _tops(leaves.withColumnRenamed("leaf", "digest").select("tree", "place", "total", "digest"), block_levels)
    inner = stored(_ways_to_top(tops, -(-places.largest // FANOUT ** block_levels), block_levels), "merkle-inner")
    subroots = inner.filter("place = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(places.trees).cast("long").alias("total"),
        F.col("top").alias("digest"))
    above = _ways_to_top(subroots, places.trees, block_levels).select(
        F.col("place").alias("tree"), F.col("top").alias("root"), F.col("before").alias("before_root"),
        F.col("after").alias("after_root"))
    outside = inner.join(above, "tree").select(
        "tree", "place", F.col("top").alias("subroot"), F.col("root").alias("top"),
        F.concat("before", "before_root").alias("before"), F.concat("after", "after_root").alias("after"))
    proofs = _in_blocks(leaves, block_levels).cogroup(outside.groupBy("tree", "place")).applyInPandas(
        lambda block, above: _block_proofs(block_levels, block, above),
        "row_no long, doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
        "folded_root string")
    return proofs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
