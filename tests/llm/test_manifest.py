"""The manifest against a tree that is built row by row."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encode(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of (hash, members), and each member's siblings on the way."""
    siblings = {m: [] for _, members in nodes for m in members}
    while len(nodes) > 1:
        level = []
        for k in range(0, len(nodes), 3):
            run = nodes[k:k + 3]
            for place, (_, members) in enumerate(run):
                for m in members:
                    siblings[m].append((place, [x for x, _ in run]))
            level.append((h(*(x for x, _ in run)), [m for _, members in run for m in members]))
        nodes = level
    return nodes[0][0], siblings


def by_hand(rows, damage):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((encode(*row), row))
    tops, proofs = [], {}
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(groups[source], key=lambda x: x[1][0])
        subroot, siblings = climb([(leaf, [row]) for leaf, row in leaves])
        tops.append((subroot, [source]))
        proofs |= {row: (leaf, subroot, siblings[row]) for leaf, row in leaves}
    root, above = climb(tops)
    out = {}
    for row, (leaf, subroot, below) in proofs.items():
        levels = below + above[row[1]]
        folded = encode(*damage(row))
        for place, run in levels:
            folded = h(*run[:place], folded, *run[place + 1:])
        proof = h(*(x for place, run in levels for k, x in enumerate(run) if k != place))
        out[row[0]] = (leaf, subroot, root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("levels", [1, 7])
def test_equals_a_tree_built_by_hand(spark, levels):
    sizes = {"a": 1, "b": 3, "c": 37, None: 4, "": 1, "é": 10, "src": 85, "z|": 28}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            text = [None, "", "one\ntwo\n", "x" * number, "é\n"][number % 5]
            rows.append((number * 7919 % 10_007, source, "en" if number % 3 else None, number, text))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"tree": F.lit(1), "hash": F.lit("x")})

    def damage(row):
        return (*row[:4], row[4].replace("\n", "") if row[4] and row[0] % 2 else row[4])

    copy = F.when(F.col("doc_id") % 2 == 1, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = {r.doc_id: tuple(r)[1:] for r in manifest.verify_copy(docs, copy, block_levels=levels).collect()}
    assert got == by_hand(rows, damage)


def test_one_row_repeated_rows_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    row = (None, None, None, None, None)
    one = manifest.verify_copy(spark.createDataFrame([row], schema), F.col("text")).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == h("-----") and one.proof_sha256 == h()
    twice = manifest.verify_copy(spark.createDataFrame([row, row], schema), F.col("text")).collect()
    assert [r.root for r in twice] == [h(h("-----") * 2)] * 2
    assert manifest.verify_copy(spark.createDataFrame([], schema), F.col("text")).count() == 0


def test_finds_the_damaged_rows_of_a_table(spark, odd):
    found = {r.doc_id: r.verified for r in manifest.manifest_job(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert found == {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 2 == 1 or "\n" not in (r.text or "") for r in docs}
