"""A manifest of hashes that proves of every row whether it is still what it was.

Rows are the leaves of a binary hash tree for each group; the groups' roots are the leaves of one
more tree, whose root stands for the whole table. A node is the hash of its children's digests, also
where it has only one.

A tree is stored in aligned subtrees of BLOCK_LEVELS levels below their root, one row for each. The
roots of blocks are the leaves of the next blocks above, until one is left. Within a block, nodes
stand in van Emde Boas order: the top half of the levels first, then each subtree below it, all split
the same way again. A path from a leaf to the root so stays within few stretches of memory, whatever
the size of a cache line. `address` finds a node's place without any pointers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.operators.running import with_running_total
from lakehold.workspace import new_run_dir

#: Levels of a block below its root; a block has up to two to this power leaves.
BLOCK_LEVELS = 10

#: What wraps a digest on its way up: the parent is the hash of `left`, the digest and `right`.
STEPS = "array<struct<left: string, right: string>>"


def address(level: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Place in van Emde Boas order of nodes `index` on `level` (the root's is 0) of a tree with `levels` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if level < top:
        return address(level, index, top)
    below, bottom = level - top, levels - top
    tree = index >> below
    return (1 << top) - 1 + tree * ((1 << bottom) - 1) + address(below, index - (tree << below), bottom)


def build_block(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes over the given digests, in van Emde Boas order; places without a node are empty."""
    nodes = np.zeros((2 << height) - 1, "S64")
    for level in range(height, -1, -1):
        nodes[address(level, np.arange(len(leaves)), height + 1)] = leaves
        pairs = zip(leaves[::2].tolist(), [*leaves[1::2].tolist(), b""])
        leaves = np.array([hashlib.sha256(left + right).hexdigest().encode() for left, right in pairs], "S64")
    return nodes


def siblings(nodes: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands left and right of each leaf's ancestors in a block, from the leaf up: a row for each leaf."""
    height = (len(nodes) + 1).bit_length() - 2
    sides = np.zeros((2, leaves, height), "S64")
    for step in range(height):
        index = np.arange(leaves) >> step
        sides[1 - (index & 1), np.arange(leaves), step] = nodes[address(height - step, index ^ 1, height + 1)]
    return sides[0], sides[1]


def _build(leaves: DataFrame) -> DataFrame:
    """The blocks over `leaves` (group, place, total, leaf, row), each with the rows below it in order."""
    kinds = {name: leaves.schema[name].dataType.simpleString() for name in ("group", "row")}

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total, place = table["total"][0].as_py(), table["place"][0].as_py()
        # A block that is a whole tree ends where one node is left; all others are of full height.
        height = min(BLOCK_LEVELS, (total - 1).bit_length())
        nodes = build_block(table["leaf"].to_numpy().astype("S64"), height)
        return pa.table(
            {
                "group": table["group"][:1],
                "place": [place >> BLOCK_LEVELS],
                "total": [-(-total >> BLOCK_LEVELS)],
                "leaf": [nodes[0].decode()],
                "nodes": pa.array([[node.decode() for node in nodes.tolist()]]),
                "rows": pa.ListArray.from_arrays([0, len(table)], table["row"].combine_chunks()),
            }
        )

    schema = (
        f"group {kinds['group']}, place bigint, total bigint, leaf string, nodes array<string>, rows array<{kinds['row']}>"
    )
    block = F.shiftright("place", BLOCK_LEVELS)
    return leaves.groupBy("group", block).applyInArrow(build, schema)


def _descend(blocks: DataFrame) -> DataFrame:
    """`group`, `row` and `steps` to the tree's root for each row below `blocks`, whose own `steps` are given."""
    kinds = {name: blocks.schema[name].dataType for name in ("group", "rows")}

    def descend(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                group, rows, nodes, steps = (batch.column(name)[i : i + 1] for name in ("group", "rows", "nodes", "steps"))
                rows, upper = rows.flatten(), steps.flatten()
                sides = siblings(nodes.flatten().to_numpy(zero_copy_only=False).astype("S64"), len(rows))
                sides = [
                    np.hstack([side, np.tile(upper.field(k).to_numpy(zero_copy_only=False).astype("S64"), (len(rows), 1))])
                    for k, side in enumerate(sides)
                ]
                ends = np.arange(len(rows) + 1, dtype=np.int32) * sides[0].shape[1]
                texts = [pa.array(side.ravel().tolist(), pa.binary()).cast(pa.string()) for side in sides]
                path = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(texts, ["left", "right"]))
                group = group.take(pa.array(np.zeros(len(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([group, rows, path], ["group", "row", "steps"])

    schema = f"group {kinds['group'].simpleString()}, row {kinds['rows'].elementType.simpleString()}, steps {STEPS}"
    return blocks.select("group", "rows", "nodes", "steps").mapInArrow(descend, schema)


def _tree(leaves: DataFrame, path: str) -> tuple[DataFrame, list[DataFrame]]:
    """Write the trees over `leaves` (group, place, total, leaf, row): their roots, and their blocks from the leaves up."""
    spark, levels = leaves.sparkSession, []
    while True:
        _build(leaves).write.parquet(f"{path}/blocks-{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/blocks-{len(levels)}"))
        leaves = levels[-1].select("group", "place", "total", "leaf", F.struct("place").alias("row"))
        if not leaves.where("total > 1").head(1):
            return leaves.select("group", F.col("leaf").alias("top")), levels


def _paths(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """`group`, `row` and `steps` for each leaf, given the `steps` above each tree's root in `top`."""
    above = top.select(F.col("group").alias("_group"), F.lit(0).cast("bigint").alias("_place"), "steps")
    for blocks in reversed(levels):
        at = F.col("group").eqNullSafe(F.col("_group")) & (F.col("place") == F.col("_place"))
        found = _descend(blocks.join(above, at))
        if blocks is not levels[0]:
            above = found.select(F.col("group").alias("_group"), F.col("row.place").alias("_place"), "steps")
    return found


def write_manifest(leaves: DataFrame, path: str) -> DataFrame:
    """Write the manifest of `leaves` to `path` and return every row's way up to the root.

    `leaves` has the columns `group` (null is a group of its own), `id`, which orders a group, `leaf`
    (a hex digest) and `row`, a struct of anything that is to stay with the leaf. The result has
    `leaf`, `row`, `subroot`, `root` and `steps`, which `fold` follows. Rows with equal ids are each a leaf,
    ordered by their digests. An empty table gives no rows.
    """
    one = F.lit(1).cast("bigint")
    leaves.withColumn("one", one).write.parquet(f"{path}/rows")
    leaves = leaves.sparkSession.read.parquet(f"{path}/rows")
    counted = with_running_total(leaves, f"{path}/leaves", "group", ["id", "leaf"], "one")
    row = F.struct("leaf", "row").alias("row")
    subroots, levels = _tree(counted.select("group", F.col("before").alias("place"), "total", "leaf", row), path)
    groups = subroots.select(F.lit(0).alias("all"), "group", F.col("top").alias("leaf"), one.alias("one"))
    groups = with_running_total(groups, f"{path}/groups", "all", ["group"], "one")
    row = F.struct("group", F.col("leaf").alias("subroot")).alias("row")
    root, upper = _tree(
        groups.select(F.col("all").alias("group"), F.col("before").alias("place"), "total", "leaf", row), f"{path}/top"
    )
    tops = _paths(upper, root.select("group", F.array().cast(STEPS).alias("steps")))
    tops = tops.join(root.select("group", F.col("top").alias("root")), "group").select("row.*", "root", "steps")
    ends = tops.select(F.col("group").alias("_group"), "subroot", "root")
    ways = _paths(levels, tops).join(ends, F.col("group").eqNullSafe(F.col("_group")))
    return ways.select("row.*", "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def leaf_digest(*values: Column) -> Column:
    """Hash of a row: each value's length in bytes, a colon and the value as text, or a dash for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def verify_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the manifest of `docs`, one tree for each language, and check a copy with altered rows against it.

    The copy stands for documents that were tampered with: wherever 7 divides the checksum of the
    `doc_id`, its `n_chars` is one more. Returns for each row the digests of the manifest, a hash of
    its siblings on the way up, the root that the copy's row leads to, and whether that is the true
    one. Rows without `n_chars` are the same in the copy.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = F.when(altered, leaf_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]))
    leaf = leaf_digest(*map(F.col, columns))
    row = F.struct(F.col("doc_id"), found.alias("found")).alias("row")
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf.alias("leaf"), row)
    proofs = write_manifest(leaves, path or new_run_dir(docs.sparkSession, "manifest"))
    beside = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    folded = fold(F.coalesce("row.found", "leaf"), F.col("steps"))
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root",
        F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
