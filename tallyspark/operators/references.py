"""Deleting rows that other tables refer to.

A database looks at every reference when a row is deleted.  Here one walk over the declared
references does it for all rows at once: a reference that blocks keeps the parent row, one
that cascades takes the child row along, and one that clears leaves it without a parent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class Reference:
    """``child.column`` names a ``parent`` row; ``on_delete`` is block, cascade or clear."""

    child: str
    column: str
    parent: str
    on_delete: str = "block"


def _children(tables: dict[str, DataFrame], references: list[Reference], parent: str) -> list[Reference]:
    return [r for r in references if r.parent == parent and r.child in tables]


def blocked_rows(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference],
                 parent: str, requested: DataFrame) -> DataFrame:
    """Those of the ``requested`` keys of ``parent`` that cannot be deleted: a blocking
    reference names them, or one of the rows that would go with them."""
    blocked = requested.limit(0)
    for r in _children(tables, references, parent):
        named = tables[r.child].join(requested, F.col(r.column) == F.col("key"), "left_semi")
        if r.on_delete == "cascade" and _children(tables, references, r.child):
            below = blocked_rows(tables, keys, references, r.child, named.select(F.col(keys[r.child]).alias("key")).distinct())
            named = named.join(below, F.col(keys[r.child]) == F.col("key"), "left_semi")
        elif r.on_delete != "block":
            continue
        blocked = blocked.union(named.select(r.column))
    return blocked.distinct()


def remove_rows(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference],
                parent: str, gone: DataFrame) -> dict[str, DataFrame]:
    """``tables`` after the rows of ``parent`` with the keys ``gone``, none of them blocked,
    are deleted.  Tables that no reference reaches are the same objects as before."""
    out = tables | {parent: tables[parent].join(gone, F.col(keys[parent]) == F.col("key"), "left_anti")}
    for r in _children(tables, references, parent):
        child = out[r.child]
        if r.on_delete == "clear":
            found = child.join(gone, F.col(r.column) == F.col("key"), "left")
            out[r.child] = found.select(*[F.when(F.col("key").isNull(), F.col(c)).alias(c) if c == r.column else F.col(c)
                                          for c in child.columns])
        elif r.on_delete == "cascade":
            if _children(tables, references, r.child):
                rows = child.join(gone, F.col(r.column) == F.col("key"), "left_semi")
                out = remove_rows(out, keys, references, r.child, rows.select(F.col(keys[r.child]).alias("key")).distinct())
            else:
                out[r.child] = child.join(gone, F.col(r.column) == F.col("key"), "left_anti")
    return out


def delete_rows(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference],
                parent: str, requested: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the rows of ``parent`` whose keys are in the one column of ``requested``, unless
    a reference blocks it.  Returns the keys of the deleted rows and all tables afterwards.

    ``keys`` names each table's key column.  References must not form a cycle.  NULL keys and
    NULL references match nothing.
    """
    requested = requested.toDF("key").distinct()
    gone = requested.join(blocked_rows(tables, keys, references, parent, requested), "key", "left_anti")
    return gone, remove_rows(tables, keys, references, parent, gone)
