"""A Merkle manifest of a dataset: a digest that vouches for every row, and proofs for single rows.

The rows of each group form a tree in which three neighbours at a time are hashed into their
parent; the roots of the groups form one more tree.  Trees are stored in blocks, aligned
subtrees of up to eight levels below their root.  Roots of blocks are the leaves of the
blocks above, so no task ever sees more than one block.

Within a block, nodes follow the layout of van Emde Boas: a tree is cut at half its
height, the top half is stored first and then each subtree below it, all of them cut again in
the same way.  Nodes near each other in the tree so lie near each other in storage, whatever
the size of a page.  One piece of arithmetic gives a node's place when it is stored and
when siblings are looked up.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.shipping import share_code
from tessera.llm.tables import written
from tessera.operators.relational import number_rows, range_buckets

RUN = 3
BELOW = 8
LEAVES = RUN ** BELOW


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row's values in order: null counts as ``-``, others as their size in bytes, a colon and themselves."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _size(levels: int) -> int:
    return (RUN ** levels - 1) // (RUN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes number `index` of a depth lie in a stored tree of so many levels."""
    place = np.zeros_like(index)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth, levels = depth - top, levels - top
        under = RUN ** depth
        place = place + _size(top) + index // under * _size(levels)
        index = index % under
    return place


def _levels(leaves: int) -> int:
    levels = 1
    while RUN ** (levels - 1) < leaves:
        levels += 1
    return levels


def _block_levels(leaves_of_tree: int) -> int:
    """Levels of a tree's blocks: a tree that fits into one block ends with its root, others have full blocks."""
    return _levels(min(leaves_of_tree, LEAVES))


def store(leaves: list[str], levels: int) -> bytes:
    """All nodes of the tree over some leaves; those that a short last run leaves out are zero."""
    nodes, row = np.zeros((_size(levels), 32), np.uint8), leaves
    for depth in range(levels - 1, -1, -1):
        nodes[address(depth, np.arange(len(row)), levels)] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        row = [sha256("".join(row[k:k + RUN]).encode()).hexdigest() for k in range(0, len(row), RUN)]
    return nodes.tobytes()


_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def siblings(stored: bytes, leaves: int, levels: int, above: list[dict]) -> pa.ListArray:
    """For every leaf, what stands left and right of its way in each run up to the block's root, and then `above`."""
    nodes = np.frombuffer(stored, np.uint8).reshape(-1, 32)
    steps, picked, count, at = [], [], leaves, np.arange(leaves)
    for depth in range(levels - 1, 0, -1):
        row = nodes[address(depth, np.arange(count), levels)].tobytes().hex()
        picked.append(len(steps) + at)
        steps += [{"left": row[64 * (k - k % RUN):64 * k], "right": row[64 * (k + 1):64 * (k - k % RUN + RUN)]} for k in range(count)]
        count, at = -(-count // RUN), at // RUN
    for step in above:
        picked.append(np.full(leaves, len(steps)))
        steps.append(step)
    order = np.stack(picked, axis=1).reshape(-1) if picked else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1) * len(picked), pa.int32()), pa.array(steps, _STEP).take(pa.array(order)))


def _store_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("position")
    total = rows.column("total")[0].as_py()
    nodes = store(rows.column("node").to_pylist(), _block_levels(total))
    return pa.table({"tree": rows.column("tree")[:1], "block": rows.column("block")[:1], "total": [total], "leaves": [len(rows)],
                     "nodes": pa.array([nodes], pa.binary())})


_BLOCK = "tree string, block long, total long, leaves long, nodes binary"
_PROOF = "proof array<struct<left:string,right:string>>"


def _prove_blocks(batches):
    """A row for each leaf of each block."""
    for batch in batches:
        for block in batch.to_pylist():
            proof = siblings(block["nodes"], block["leaves"], _block_levels(block["total"]), block["above"])
            first = block["block"] * LEAVES
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["tree"]] * len(proof), pa.string()), pa.array(np.arange(first, first + len(proof))), proof], names=["tree", "position", "proof"])


def _prove_rows(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    rows, block = rows.sort_by("position"), blocks.to_pylist()[0]
    proof = siblings(block["nodes"], block["leaves"], _block_levels(block["total"]), block["above"])
    subroot = pa.array([block["subroot"]] * len(rows), pa.string())
    return pa.table({"row": rows.column("row"), "leaf": rows.column("node"), "subroot": subroot, "proof": proof})


def _blocks(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of all trees, from the leaves (``tree, position, total, node``) upwards."""
    levels, most = [], None
    while most is None or most > LEAVES:
        blocks = (nodes.select("tree", F.expr(f"position div {LEAVES}").alias("block"), "position", "total", "node")
                  .groupBy("tree", "block").applyInArrow(_store_block, _BLOCK))
        levels.append(written(blocks))
        most = levels[-1].agg(F.max("total")).first()[0] or 0
        nodes = levels[-1].where(f"total > {LEAVES}").select(
            "tree", F.col("block").alias("position"), F.expr(f"(total + {LEAVES - 1}) div {LEAVES}").alias("total"), _root("nodes").alias("node"))
    return levels


def _root(nodes: str) -> Column:
    # A tree's root is stored first.
    return F.lower(F.hex(F.substring(nodes, 1, 32)))


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree, from the level at which one block holds the rest of it."""
    done = [blocks.where(f"total <= {LEAVES}").select("tree", _root("nodes").alias("node")) for blocks in levels]
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _with_above(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks, each with the proof of its root (``above``), handed down from the trees' roots."""
    handed = None
    for blocks in reversed(levels):
        top = blocks.where(f"total <= {LEAVES}").join(above, "tree")
        if handed is not None:
            top = top.unionByName(blocks.where(f"total > {LEAVES}").join(handed, ["tree", "block"]))
        handed = top.mapInArrow(_prove_blocks, f"tree string, position long, {_PROOF}").select(
            "tree", F.col("position").alias("block"), F.col("proof").alias("above"))
    return top


def _positions(rows: DataFrame) -> DataFrame:
    """Number the rows of each tree from 0 in the order of ids and digests.

    Ranges of ids are numbered side by side, so a tree may hold most of all rows.
    """
    ranges = range_buckets(rows, "id")
    counts = ranges.groupBy("tree", "_bucket").agg(F.count("*").alias("n"))
    own = Window.partitionBy("tree")
    before = F.sum("n").over(own.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("tree", "_bucket", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(own).alias("total"))
    place = F.row_number().over(Window.partitionBy("tree", "_bucket").orderBy("id", "node"))
    return (ranges.withColumn("place", place).join(offsets, ["tree", "_bucket"])
            .select("tree", (F.col("before") + F.col("place") - 1).alias("position"), "total", "node", "row"))


def prove(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Build the manifest of a table and return the proof of every row.

    A row's leaf is the :func:`row_digest` of `columns`.  Leaves ascend by id within a group
    (null first, rows that repeat an id by their digests), groups by the bytes of their names (null
    first).  In both trees the last run of a level may be shorter, and a lone leaf is its own root.
    Returns `id_col` and the columns `keep` with ``leaf``, ``subroot`` (the group's root), ``root`` and
    ``proof``: for each level, the digests left and right of the way up.  ``fold(leaf, proof)`` gives
    the root only for the row as it was.  An empty table has no rows and no root.
    """
    spark = docs.sparkSession
    share_code(spark)
    carried = F.struct(F.col(id_col), *(F.col(c) for c in keep if c != id_col)).alias("row")
    # Names keep their order; the null group comes before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = written(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest([F.col(c) for c in columns]).alias("node"), carried))
    rows = written(_positions(leaves))
    groups = _blocks(rows)
    subroots = written(_roots(groups))
    numbered = written(number_rows(subroots, ["tree"], "position", start=0))
    top = _blocks(numbered.select(F.lit("").alias("tree"), "position", F.lit(numbered.count()).cast("long").alias("total"), "node"))
    whole = _roots(top).first()
    nothing = spark.createDataFrame([("", [])], "tree string, above array<struct<left:string,right:string>>")
    proofs = _with_above(top, nothing).mapInArrow(_prove_blocks, f"tree string, position long, {_PROOF}")
    above = written(numbered.join(proofs.drop("tree"), "position").select("tree", F.col("proof").alias("above")))
    blocks = _with_above(groups, above).join(subroots.select("tree", F.col("node").alias("subroot")), "tree")

    schema = StructType([leaves.schema["row"], *StructType.fromDDL(f"leaf string, subroot string, {_PROOF}")])
    proven = (rows.withColumn("block", F.expr(f"position div {LEAVES}")).groupBy("tree", "block")
              .cogroup(blocks.groupBy("tree", "block")).applyInArrow(_prove_rows, schema))
    return proven.select("row.*", "leaf", "subroot", F.lit(whole.node if whole else None).cast("string").alias("root"), "proof")
