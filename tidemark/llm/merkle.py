"""Merkle manifest of a dataset: proves for each row that it is part of the dataset and unchanged.

Every row is a leaf.  The leaves of a group form a tree in which three neighbours hash to their parent; the roots of the
groups form one more tree, whose root stands for the dataset.

Trees are cut into aligned blocks, of 729 leaves by default, each built within a task; the tops of the blocks are the leaves of the
next round, until one node is left.  The trees are persistent: a changed leaf makes a new version of which only its
ancestors are new.  The version starts in the block of the leaf and goes on there with the untouched nodes of the upper
rounds, so that no task sees all versions of a large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.joins import broadcast_if_small
from tidemark.session import ship_package, stage_table

FAN = 3
BLOCK_HEIGHT = 6
PROOF = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow(leaves: list[str], levels: int) -> list[list[str]]:
    """All nodes of a block by level, from its leaves to its top."""
    tree = [leaves]
    for _ in range(levels):
        nodes = tree[-1]
        tree.append([digest("".join(nodes[i:i + FAN])) for i in range(0, len(nodes), FAN)])
    return tree


def siblings(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands before and after the leaf, and then each of its ancestors, in their runs of three."""
    found = []
    for nodes in tree[:-1]:
        first = place - place % FAN
        found.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + FAN])))
        place //= FAN
    return found


def new_version(leaf: str, shared: list[tuple[str, str]]) -> str:
    """The top of the version that a changed leaf makes: only its ancestors are computed, their siblings are shared."""
    for before, after in shared:
        leaf = digest(before + leaf + after)
    return leaf


def _levels(size: int, height: int) -> int:
    """How many levels a block of a tree with ``size`` leaves has, at most ``height``."""
    levels = 0
    while size > 1 and levels < height:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add each row's position in its tree, from 0, and the tree's size.

    Rows are sorted by ranges over all tasks; only the number of rows by tree and range is summed up, so that one tree
    may hold any share of the rows.
    """
    keys = [tree, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    placed = stage_table(placed, "ordered").withColumn("part", F.shiftrightunsigned("row", 33))
    ranges = placed.groupBy(F.col(tree).alias("of"), F.col("part").alias("of_part")).agg(
        F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of")
    ranges = stage_table(ranges.select("of", "of_part", "first", F.sum("rows").over(whole).alias("size"), (
        F.sum("rows").over(whole.orderBy("of_part")) - F.col("rows")).alias("earlier")), "ranges")
    same = (F.col("part") == F.col("of_part")) & F.col(tree).eqNullSafe(F.col("of"))
    return placed.join(broadcast_if_small(ranges, 100), same).select(
        *rows.columns, (F.col("row") - F.col("first") + F.col("earlier")).alias("position"), "size")


def _tops(blocks: DataFrame, height: int) -> DataFrame:
    """The top of each block as a leaf of the next round."""
    rows = blocks.select("tree", "block", "size", F.col("nodes.digest").alias("digests"))

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [grow(leaves.as_py(), _levels(size.as_py(), height))[-1][0] for size, leaves in zip(batch[2], batch[3])]
            sizes = [-(-size // FAN ** height) for size in batch[2].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(sizes, pa.int64()), pa.array(tops, pa.string())],
                                             ["tree", "position", "size", "digest"])

    return rows.mapInArrow(climb, T.StructType([rows.schema["tree"]]).add("position", "long").add("size", "long")
                           .add("digest", "string"))


def _rounds(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees: the blocks of each round, from the leaves up, and (tree, digest) of the roots."""
    rounds = []
    while True:
        others = [c for c in nodes.columns if c not in ("tree", "size", "position")]
        blocks = nodes.groupBy("tree", "size", F.expr(f"position div {FAN ** height}").alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("position", *others))).alias("nodes"))
        rounds.append(stage_table(blocks, "blocks"))
        nodes = stage_table(_tops(rounds[-1], height), "tops")
        if nodes.where("size > 1").isEmpty():
            return rounds, nodes.select("tree", "digest")


def _below(blocks: DataFrame, above: DataFrame, height: int, columns: T.StructType, describe: Callable) -> DataFrame:
    """Join each block with the way from its top to the root; ``describe`` makes rows of both for the block's nodes."""
    above = above.withColumnsRenamed({"tree": "of", "position": "top"})
    rows = blocks.join(broadcast_if_small(above, 4096), F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("top")))
    rows = rows.select("tree", "size", "nodes", "path", "subroot", "root")

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, size, nodes, path, subroot, root in zip(*batch.columns):
                nodes, path = nodes.as_py(), [(s["before"], s["after"]) for s in path.as_py()]
                block = grow([node["digest"] for node in nodes], _levels(size.as_py(), height))
                found = [describe(node, siblings(block, i) + path, subroot.as_py(), root.as_py())
                         for i, node in enumerate(nodes)]
                made = pa.RecordBatch.from_pylist(found, batch_schema)
                yield pa.RecordBatch.from_arrays([pa.repeat(tree, len(nodes)), *made.columns], ["tree", *batch_schema.names])

    batch_schema = to_arrow_schema(columns)
    return rows.mapInArrow(descend, T.StructType([rows.schema["tree"], *columns]))


def _proof(path: list[tuple[str, str]]) -> list[dict]:
    return [{"before": before, "after": after} for before, after in path]


def _upper(node: dict, path: list[tuple[str, str]], subroot: str, root: str) -> dict:
    return {"position": node["position"], "path": _proof(path), "subroot": subroot, "root": root}


def _leaf(node: dict, path: list[tuple[str, str]], subroot: str, root: str) -> dict:
    folded = new_version(node["received"], path)
    return {"id": node["id"], "leaf": node["digest"], "subroot": subroot, "root": root, "proof": _proof(path),
            "folded_root": folded, "verified": folded == root}


def _paths(rounds: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """For the top of each block of leaves: the siblings from there to the root.  ``roots`` has the way on from each tree."""
    above = roots.withColumn("position", F.lit(0).cast("long"))
    columns = T._parse_datatype_string(f"position long, path {PROOF}, subroot string, root string")
    for blocks in reversed(rounds[1:]):
        above = stage_table(_below(blocks, above, height, columns, _upper), "paths")
    return above


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns: ``-`` for null, else the number of UTF-8 bytes, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def verify_rows(docs: DataFrame, columns: list[str], received: dict[str, str] | None = None, id_col: str = "doc_id",
                group_col: str = "source", height: int = BLOCK_HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` over ``columns`` and check every row, as received, against it.

    ``received`` names the columns that hold later versions of some of ``columns``.  Returns for each row: id; leaf, its
    digest; subroot, that of its group; root, that of the dataset; proof, the siblings before and after it and each of
    its ancestors; folded_root, the root computed from the row as received and its proof; verified, whether both agree.

    In a group, rows ascend by id, nulls first; rows with equal ids by their digests.  Groups ascend by the bytes of
    their names; null is a group, the first.  An empty table gives no rows.  Blocks of 3 ** ``height`` leaves are built
    at once.
    """
    ship_package(docs.sparkSession)
    later = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("tree"),
                         leaf_digest([F.col(c) for c in columns]).alias("digest"), leaf_digest(later).alias("received"))
    leaves = _numbered(stage_table(leaves, "leaves"), "tree", ["id", "digest", "received"])
    rounds, subroots = _rounds(leaves, height)

    groups = _numbered(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"])
    group_rounds, root = _rounds(groups, height)
    start = root.select("tree", F.array().cast(PROOF).alias("path"), F.lit(None).cast("string").alias("subroot"),
                        F.col("digest").alias("root"))
    named = T.StructType([T.StructField("name", leaves.schema["tree"].dataType)])
    ways = _below(group_rounds[0], _paths(group_rounds, start, height), height,
                  T.StructType([*named, *T._parse_datatype_string(f"path {PROOF}, subroot string, root string")]),
                  lambda node, path, _, top: {"name": node["name"], "path": _proof(path), "subroot": node["digest"], "root": top})
    ways = stage_table(ways.select(F.col("name").alias("tree"), "path", "subroot", "root"), "groups")

    result = T.StructType([T.StructField("id", leaves.schema["id"].dataType), *T._parse_datatype_string(
        f"leaf string, subroot string, root string, proof {PROOF}, folded_root string, verified boolean")])
    checked = _below(rounds[0], _paths(rounds, ways, height), height, result, _leaf)
    return checked.select(F.col("id").alias(id_col), *result.names[1:])
