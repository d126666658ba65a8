"""A Merkle manifest of a dataset: a digest of each row, of each source and of
everything, with the proof that ties a row to the whole.

The rows of a source are its leaves, in order. Sixteen neighbours at a time are
joined into a digest, then sixteen of these, until one is left: the source's root.
The roots of the sources are joined likewise.

A block of 4,096 neighbouring leaves is three levels of its tree. Blocks are
reduced to their tops first. The tops form a tree of the same kind, so each block
learns the digests outside it that its leaves' proofs need. These outer nodes then
meet the leaves in their block, where proofs are put together and folded. A task
holds one block at a time, however large the source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.texts import durable

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS
PATHS = "tree long, place long, path array<string>, top string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field_text(column: Column) -> Column:
    """A value with its length in bytes before it; ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(columns: list[Column]) -> Column:
    return F.sha2(F.concat(*[field_text(c) for c in columns]).cast("binary"), 256)


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block and the levels above them, in a tree of ``size``
    nodes. A tree of one node has no further level."""
    found = [nodes]
    while size > 1 and len(found) <= BLOCK_LEVELS:
        last = found[-1]
        found.append([digest("".join(last[i:i + FAN])) for i in range(0, len(last), FAN)])
        size = -(-size // FAN)
    return found


def siblings(block: list[list[str]], place: int) -> list[str]:
    """What stands left and right of a node in its run of sixteen, level by level,
    up to the top of the block."""
    path = []
    for level in block[:-1]:
        first = place - place % FAN
        path += ["".join(level[first:place]), "".join(level[place + 1:first + FAN])]
        place //= FAN
    return path


def folded(node: str, path: list[str]) -> str:
    """The top that a node gives with the siblings of ``path``."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        node = digest(left + node + right)
    return node


def block_top(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    size = int(rows["size"].iloc[0])
    block = levels(rows["node"].tolist(), size)
    return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "place": [rows["place"].iloc[0] // BLOCK],
                         "size": [-(-size // BLOCK)], "node": [block[-1][0]]})


def blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def block_paths(nodes: DataFrame) -> DataFrame:
    """(tree, place, path, top) of each block of ``nodes``: the siblings on the way
    from the top of the block to that of its tree."""
    tops = durable(blocks(nodes).applyInPandas(block_top, "tree long, place long, size long, node string"))
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", "place", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))

    def extend(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        path, top = list(outer["path"].iloc[0]), outer["top"].iloc[0]
        return pd.DataFrame([(r.tree, r.place, inner + path, top) for r, inner in with_siblings(rows)],
                            columns=["tree", "place", "path", "top"])

    return durable(meet(tops, block_paths(tops), extend, PATHS))


def with_siblings(rows: pd.DataFrame) -> Iterator[tuple]:
    """Each node of a block in order, with its siblings inside the block."""
    rows = rows.sort_values("place")
    block = levels(rows["node"].tolist(), int(rows["size"].iloc[0]))
    for place, row in enumerate(rows.itertuples(index=False)):
        yield row, siblings(block, place)


def meet(nodes: DataFrame, outer: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on the nodes of each block and the outer nodes of the block."""
    return blocks(nodes).cogroup(outer.groupBy("tree", "place")).applyInPandas(work, schema)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``number``, 0 to n - 1 in the order of the columns ``order``. Ranges of
    rows are sorted on their own, then the sizes of earlier ranges are added. There
    are as many ranges as shuffle partitions, which bounds the table of sizes."""
    placed = durable(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_place", F.monotonically_increasing_id())
                     .withColumn("_range", F.shiftright("_place", 33)))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_add"))
    return (placed.join(F.broadcast(offsets), "_range").withColumn("number", F.col("_place") + F.col("_add"))
            .drop("_place", "_range", "_add"))


def prove_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``rows``, then ``leaf``, ``subroot`` (of the row's
    source), ``root``, ``proof_sha256`` (digest of all siblings on the way from the
    leaf to the root) and ``folded_root``: the root that ``claimed`` gives with
    these siblings. It equals ``root`` if ``claimed`` is the leaf.

    ``rows`` also has the columns source, id, leaf and claimed. Leaves stand in the
    order of id, then leaf, and sources by name in UTF-8; nulls come first. Rows that
    are equal are leaves of their own. An empty table gives no row.
    """
    names = {c: f"_keep_{i}" for i, c in enumerate(keep)}
    kept = [F.col(f"`{c}`").alias(n) for c, n in names.items()]
    leaves = durable(rows.select(*kept, F.col("source").cast("string").alias("_source"), F.col("id").alias("_id"),
                                 F.col("leaf").alias("node"), "claimed"))
    leaves = durable(numbered(leaves, ["_source", "_id", "node"]))
    sources = leaves.groupBy("_source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = durable(numbered(sources, ["_source"]).select(F.col("_source").alias("_name"), "first", "size",
                                                            F.col("number").alias("tree")))
    nodes = leaves.join(sources, F.col("_source").eqNullSafe(F.col("_name"))).select(
        *names.values(), "tree", (F.col("number") - F.col("first")).alias("place"), "size", "node", "claimed")
    in_source = block_paths(nodes.select("tree", "place", "size", "node"))
    roots = in_source.where("place = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(sources.count()).alias("size"),
        F.col("top").alias("node"))
    of_source = meet(roots, block_paths(roots), whole_path, "tree long, above array<string>, root string")
    outer = (in_source.join(of_source, "tree")
             .select("tree", "place", F.concat("path", "above").alias("path"), F.col("top").alias("subroot"), "root"))

    def prove(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        above, subroot, root = list(outer["path"].iloc[0]), outer["subroot"].iloc[0], outer["root"].iloc[0]
        found = []
        for row, inner in with_siblings(rows):
            path = inner + above
            found.append((row.tree, row.place, subroot, root, digest("".join(path)), folded(row.claimed, path)))
        return pd.DataFrame(found, columns=["tree", "place", "subroot", "root", "proof_sha256", "folded_root"])

    proofs = meet(nodes.select("tree", "place", "size", "node", "claimed"), outer, prove,
                  "tree long, place long, subroot string, root string, proof_sha256 string, folded_root string")
    return nodes.join(proofs, ["tree", "place"]).select(
        *[F.col(n).alias(c) for c, n in names.items()], F.col("node").alias("leaf"), "subroot", "root",
        "proof_sha256", "folded_root")


def whole_path(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """For each source, the siblings on the way from its root to that of everything."""
    above, root = list(outer["path"].iloc[0]), outer["top"].iloc[0]
    return pd.DataFrame([(r.place, inner + above, root) for r, inner in with_siblings(rows)],
                        columns=["tree", "above", "root"])
