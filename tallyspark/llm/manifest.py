"""Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are the leaves of a tree for each group, whose roots are the leaves of one more
tree.  A tree's leaves are cut into aligned blocks; each block hashes its own subtree.
Blocks then exchange roots like a butterfly: in every round, the blocks at the same place
of ``FANOUT`` neighbouring subtrees swap these subtrees' roots, and each hashes the parent
for itself.  After the last round every block knows its whole way up, so no proof is handed
down, and no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyspark.session import cut_lineage

FANOUT = 3
#: Levels of a block's subtree above its leaves: 2,187 leaves a block.
BLOCK_LEVELS = 7
#: Siblings before and after a node, level by level from the leaf.
PROOF = "array<struct<before: string, after: string>>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(columns: Iterable[Column]) -> Column:
    """SHA-256 of some values: ``-`` for null, else the byte count, a colon and the value."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def place_leaves(leaves: DataFrame, order_by: list[str], block_levels: int) -> DataFrame:
    """Add ``block``, ``place`` in the block and ``blocks`` of the tree to leaves with
    ``tree``, ``hash`` and others.

    Rows are sorted over all tasks.  A tree's rows before a task are found from one count
    for each task and tree, so neither a large tree nor many small ones meet in one task.
    """
    keys, size = ["tree", *order_by, "hash"], FANOUT ** block_levels
    ordered = cut_lineage(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("row", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    runs = ordered.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                       F.sum("n").over(of_tree).alias("leaves"))
    number = F.col("before") + F.col("row") - F.col("first")
    return (ordered.join(runs, ["tree", "task"])
            .withColumns({"block": F.floor(number / size), "place": number % size,
                          "blocks": F.ceil(F.col("leaves") / size)})
            .drop("row", "task", "first", "before", "leaves"))


def subtree(leaves: pa.Table, block_levels: int) -> list[list[str]]:
    """All levels of a block's subtree, from its leaves to its root.  Blocks of a tree with
    several are equally high, even if the last one has few leaves."""
    levels = [leaves.column("hash").to_pylist()]
    alone = leaves.column("blocks")[0].as_py() == 1
    while len(levels[-1]) > 1 or (not alone and len(levels) <= block_levels):
        below = levels[-1]
        levels.append([sha256("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])
    return levels


def way_up(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """Siblings before and after the node on each level below the root."""
    proof = []
    for level in levels[:-1]:
        first = place - place % FANOUT
        proof.append(("".join(level[first:place]), "".join(level[place + 1:first + FANOUT])))
        place //= FANOUT
    return proof


def block_proofs(placed: DataFrame, block_levels: int) -> DataFrame:
    """The way from each block's root up to its tree's: (tree, block, root, proof)."""
    def root(block: pa.Table) -> pa.Table:
        top = subtree(block.sort_by("place"), block_levels)[-1]
        return block.slice(0, 1).select(["tree", "block", "blocks"]).append_column("root", pa.array(top))

    placed = placed.select("tree", "block", "blocks", "place", "hash")
    state = (placed.groupBy("tree", "block").applyInArrow(root, "tree string, block long, blocks long, root string")
             .withColumn("proof", F.array().cast(PROOF)))
    state = cut_lineage(state)
    largest = state.agg(F.max("blocks")).first()[0] or 1
    width = 1  # blocks below each of the roots that are exchanged
    while width < largest:
        step = F.lit(width).cast("long")
        state = state.withColumns({
            "group": F.floor(F.col("block") / (width * FANOUT)), "child": F.floor(F.col("block") / step) % FANOUT,
            "lane": F.col("block") % step})
        # The last subtree may have fewer blocks than its neighbours; these serve several lanes.
        size = F.least(step, F.col("blocks") - F.floor(F.col("block") / step) * step)
        sent = (state.filter(F.col("blocks") > width)
                .select("tree", "group", F.explode(F.sequence("lane", step - 1, size)).alias("lane"), "child", "root"))
        swapped = (sent.groupBy("tree", "group", "lane")
                   .agg(F.sort_array(F.collect_list(F.struct("child", "root"))).alias("run")))

        def joined(keep=lambda node: F.lit(True)):
            return F.array_join(F.transform(F.filter("run", keep), lambda node: node["root"]), "")

        level = F.struct(joined(lambda node: node["child"] < F.col("child")).alias("before"),
                         joined(lambda node: node["child"] > F.col("child")).alias("after"))
        state = state.join(swapped, ["tree", "group", "lane"], "left").select(
            "tree", "block", "blocks", F.when(F.col("run").isNull(), F.col("root")).otherwise(F.sha2(joined(), 256)).alias("root"),
            F.when(F.col("run").isNull(), F.col("proof")).otherwise(F.concat("proof", F.array(level))).alias("proof"))
        width *= FANOUT
    return state.drop("blocks")


def check_rows(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of (id, tree, hash) and check the hash ``found`` of each row
    against it: (id, leaf, subroot, root, proof_sha256, folded_root, verified).

    Leaves ascend by id, then hash, in trees that ascend by ``tree``.  ``FANOUT`` neighbours
    make a node, the last of a level fewer; a tree of one leaf is that leaf.
    ``proof_sha256`` stands for the row's siblings up to the root, and ``folded_root`` is
    the root that these and ``found`` give.  An empty table gives an empty result.
    """
    def proofs(block: pa.Table, above: pa.Table) -> list[list[tuple[str, str]]]:
        levels = subtree(block, block_levels)
        rest = [(p["before"], p["after"]) for p in above.column("proof")[0].as_py()]
        return [way_up(levels, place) + rest for place in range(block.num_rows)]

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        ways = [[{"before": b, "after": a} for b, a in way] for way in proofs(block, above)]
        return pa.table({"name": block.column("name"), "root": pa.array(above.column("root").to_pylist() * len(ways)),
                         "proof": pa.array(ways, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})

    def check(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests, folded = [], []
        for found, way in zip(block.column("found").to_pylist(), proofs(block, above)):
            digests.append(sha256("".join(b + a for b, a in way)))
            for before, after in way:
                found = sha256(before + found + after)
            folded.append(found)
        return pa.table({"id": block.column("id"), "leaf": block.column("hash"),
                         "subroot": pa.array(above.column("subroot").to_pylist() * len(folded)),
                         "root": pa.array(above.column("root").to_pylist() * len(folded)),
                         "proof_sha256": pa.array(digests), "folded_root": pa.array(folded)})

    placed = cut_lineage(place_leaves(leaves, ["id"], block_levels))
    blocks = cut_lineage(block_proofs(placed, block_levels))
    trees = blocks.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("hash"))
    trees = cut_lineage(place_leaves(trees, ["name"], block_levels))
    top = trees.groupBy("tree", "block").cogroup(block_proofs(trees, block_levels).groupBy("tree", "block")).applyInArrow(
        prove, f"name string, root string, proof {PROOF}")
    above = blocks.withColumnRenamed("root", "subroot").join(
        top.select(F.col("name").alias("tree"), "root", F.col("proof").alias("upper")), "tree").select(
        "tree", "block", "subroot", "root", F.concat("proof", "upper").alias("proof"))
    kind = leaves.schema["id"].dataType.simpleString()
    checked = placed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        check, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_copy(docs: DataFrame, copy: Column, id_col: str = "doc_id", group_col: str = "source",
                columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                text_col: str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Manifest of ``docs`` and a check of a copy whose texts are ``copy`` against it.

    A row's leaf hashes ``columns``; each value of ``group_col`` has its own tree, the null
    one first.  Null values and empty texts differ.  Rows with the same id, or none, are all
    leaves; other columns do not count.
    """
    source = F.col(group_col).cast("string")
    leaves = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"),
        row_hash(F.col(c) for c in columns).alias("hash"),
        row_hash(copy if c == text_col else F.col(c) for c in columns).alias("found"))
    return check_rows(cut_lineage(leaves), block_levels).withColumnRenamed("id", id_col)


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, tested on a copy in which every second document, by
    checksum of its id, has lost its line breaks."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return verify_copy(docs, F.when(damaged, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
