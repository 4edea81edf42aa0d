"""Integrity jobs over the restaurant tables: keys, references, checks, domains,
defaults and cascades, with the constraints declared once as data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark.operators import integrity
from tallyspark.operators.references import Reference, delete_rows
from tallyspark.operators.sequence import assign_sequence
from tallyspark.plans.restaurant_orders import AS_OF, RestaurantTables, distinct_orders, ntz
from tallyspark.session import checkpoint_root, job_folder
from tallyspark.sources.sinks import mark_committed, write_table
from tallyspark.sources.tables import read_table

# Primary and unique keys per table.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "branches": [["branch_id"], ["branch_code"]],
    "dining_tables": [["table_id"], ["branch_id", "table_number"], ["qr_code_token"]],
    "menu_items": [["item_id"], ["branch_id", "sku"]],
    "qr_sessions": [["session_id"], ["session_token"]],
    "dine_orders": [["order_id"], ["order_number"]],
    "payments": [["payment_id"], ["payment_reference"], ["provider_transaction_id"], ["idempotency_key"]],
}

# (child table, column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("dining_tables", "branch_id", "branches", "branch_id"),
    ("menu_items", "branch_id", "branches", "branch_id"),
    ("qr_sessions", "table_id", "dining_tables", "table_id"),
    ("dine_orders", "session_id", "qr_sessions", "session_id"),
    ("dine_orders", "table_id", "dining_tables", "table_id"),
    ("dine_orders", "branch_id", "branches", "branch_id"),
    ("order_lines", "order_id", "dine_orders", "order_id"),
    ("order_lines", "menu_item_id", "menu_items", "item_id"),
    ("payments", "order_id", "dine_orders", "order_id"),
]

# Key column of each table, and what a deleted parent row does to the rows that name it.
KEYS = {table: keys[0][0] for table, keys in UNIQUE_KEYS.items()} | {
    "order_lines": "order_item_id", "guests": "customer_id", "staff": "staff_id"}
REFERENCES = [Reference(child, column, parent, "cascade" if (child, column) == ("order_lines", "order_id") else "block")
              for child, column, parent, _ in FOREIGN_KEYS] + [
    Reference("qr_sessions", "customer_id", "guests", "clear"),
    Reference("dine_orders", "assigned_staff_id", "staff", "clear")]


def checks() -> dict[str, dict[str, Column]]:
    """Range and ordering checks per table (a NULL outcome passes)."""
    c = F.col
    return {
        "branches": {"branch_rates": c("tax_rate").between(0, 1) & c("service_charge_rate").between(0, 1)},
        "dining_tables": {"seat_capacity": c("seat_capacity").between(1, 20)},
        "menu_items": {"menu_price": (c("base_price") >= 0) & (c("food_cost") >= 0),
                       "prep_time": c("prep_time_minutes").between(1, 180)},
        "qr_sessions": {"party_size": c("party_size").between(1, 20),
                        "session_activity": c("last_activity_at") >= c("started_at")},
        "dine_orders": {"order_discount": c("discount_amount") >= 0},
        "order_lines": {"line_quantity": c("quantity").between(1, 100),
                        "line_price": (c("unit_price") >= 0) & c("tax_rate").between(0, 1)},
        "payments": {"payment_amounts": (c("amount") >= 0) & (c("tip_amount") >= 0)
                     & (c("captured_amount") >= 0)},
    }


# Declared enumerations (exact, case-sensitive).
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "qr_sessions": {"status": ("ACTIVE", "CHECKOUT_PENDING", "CLOSED", "EXPIRED")},
    "dine_orders": {"status": ("PLACED", "IN_PREP", "READY", "SERVED", "COMPLETED", "CANCELLED")},
    "order_lines": {"item_status": ("PENDING", "PREPARING", "SERVED", "VOIDED"),
                    "op": ("INSERT", "UPDATE", "DELETE")},
    "payments": {"method": ("CARD", "CASH", "APPLE_PAY", "GOOGLE_PAY", "BANK_TRANSFER", "ONLINE_WALLET"),
                 "status": ("INITIATED", "AUTHORIZED", "CAPTURED", "FAILED", "REFUNDED",
                            "PARTIALLY_REFUNDED")},
}

# Column defaults applied when an incoming row omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "branches": {"timezone": "Australia/Sydney", "currency_code": "AUD", "tax_rate": Decimal("0.1000"),
                 "service_charge_rate": Decimal("0.0500"), "is_active": True},
    "dining_tables": {"is_active": True},
    "menu_items": {"is_vegetarian": False, "is_spicy": False, "is_available": True},
    "qr_sessions": {"status": "ACTIVE"},
    "dine_orders": {"status": "PLACED", "discount_amount": Decimal("0.00")},
    "order_lines": {"item_status": "PENDING"},
    "payments": {"tip_amount": Decimal("0.00"), "captured_amount": Decimal("0.00")},
}

# Time columns that default to the time of the insert.
STAMPED: dict[str, tuple[str, ...]] = {
    "qr_sessions": ("created_at", "updated_at", "started_at", "last_activity_at"),
    "dine_orders": ("created_at", "updated_at", "placed_at"),
}


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return integrity._union([integrity.unique_violations(tables[t], t, *key_sets) for t, key_sets in UNIQUE_KEYS.items()])


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return integrity._union([integrity.foreign_key_violations(tables[c], c, col, tables[p], pc)
                             for c, col, p, pc in FOREIGN_KEYS])


def check_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return integrity._union([integrity.check_violations(tables[t], t, spec) for t, spec in checks().items()])


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return integrity._union([integrity.domain_violations(tables[t], t, spec) for t, spec in DOMAINS.items()])


def apply_defaults(incoming: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Complete incoming rows of ``table`` with its declared defaults and time stamps."""
    from tallyspark.sources.schemas import SCHEMAS
    schema = SCHEMAS[table]
    filled = integrity.apply_defaults(incoming, DEFAULTS.get(table, {}), schema.fieldNames(), ntz(as_of),
                                      STAMPED.get(table, ("created_at", "updated_at")))
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def cascade_delete_orders(orders: DataFrame, order_lines: DataFrame, payments: DataFrame,
                          requested: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the requested orders and their lines unless a payment references them.

    Returns (report, remaining orders, remaining lines).  The report has one row per
    requested order: deleted, lines removed, and the blocking payments.
    """
    gone, kept = delete_rows({"dine_orders": orders, "order_lines": order_lines, "payments": payments},
                             KEYS, REFERENCES, "dine_orders", requested.select("order_id"))
    blocking = (payments.select("order_id", "payment_id").distinct()
                .groupBy("order_id").agg(F.count(F.lit(1)).alias("_blocking")))
    lines = (order_lines.select("order_id", "order_item_id").distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines")))
    deleted = F.col("_deleted").isNotNull()
    report = (requested.select("order_id").distinct()
              .join(gone.select(F.col("key").alias("order_id"), F.lit(True).alias("_deleted")), "order_id", "left")
              .join(blocking, "order_id", "left").join(lines, "order_id", "left")
              .select("order_id", deleted.alias("deleted"),
                      F.when(deleted, F.coalesce("_lines", F.lit(0))).otherwise(0).cast("bigint").alias("lines_removed"),
                      F.coalesce("_blocking", F.lit(0)).cast("bigint").alias("blocking_payments")))
    return report, kept["dine_orders"], kept["order_lines"]


def cascade_key_update(tables: dict[str, DataFrame], parent: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Apply ``mapping(old_key, new_key)`` to ``parent``'s key and to every child
    column referencing it (all references cascade on update)."""
    pkey = {c: pc for c, _, p, pc in FOREIGN_KEYS if p == parent}
    parent_key = next(iter(pkey.values()), None) or UNIQUE_KEYS[parent][0][0]
    out = dict(tables)
    out[parent] = integrity.remap_keys(tables[parent], parent_key, mapping)
    for child, column, p, _ in FOREIGN_KEYS:
        if p == parent and child in tables:
            out[child] = integrity.remap_keys(out[child], column, mapping)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.

def _all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = RestaurantTables(spark, data_dir)
    return {n: getattr(t, n) for n in ("branches", "dining_tables", "menu_items", "qr_sessions",
                                       "dine_orders", "order_lines", "payments")}


def unique_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_violations(_all(spark, data_dir))


def foreign_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return foreign_key_violations(_all(spark, data_dir))


def check_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_violations(_all(spark, data_dir))


def domain_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_violations(_all(spark, data_dir))


def cascade_delete_orders_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Delete every cancelled order with its lines (unless paid against), write the
    remaining orders and lines to a new run folder, and return the report."""
    orders = read_table(spark, data_dir, "dine_orders")
    lines = read_table(spark, data_dir, "order_lines")
    payments = read_table(spark, data_dir, "payments")
    requested = distinct_orders(orders).filter(F.col("status") == "CANCELLED")
    report, kept_orders, kept_lines = cascade_delete_orders(orders, lines, payments, requested)
    run = job_folder(spark, "cascade_delete_orders", out_root)
    write_table(report, f"{run}/report")
    write_table(kept_orders, f"{run}/dine_orders")
    write_table(kept_lines, f"{run}/order_lines")
    mark_committed(spark, run)
    return spark.read.parquet(f"{run}/report")


# Parent tables and their keys, renumbered parents first.
PARENT_KEYS: list[tuple[str, str]] = [
    ("branches", "branch_id"), ("dining_tables", "table_id"), ("menu_items", "item_id"),
    ("qr_sessions", "session_id"), ("dine_orders", "order_id"),
]


def renumbering(table: DataFrame, key: str) -> DataFrame:
    """(old_key, new_key): the table's distinct keys numbered consecutively in key
    order, starting after the largest current key, so a new key can never collide with
    an old one still held by a reference that has no parent row."""
    keys = table.filter(F.col(key).isNotNull()).select(key).distinct()
    start = (keys.agg(F.max(key)).first()[0] or 0) + 1
    return assign_sequence(keys, [key], "new_key", start=start).select(F.col(key).alias("old_key"), "new_key")


def cascade_key_update_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Renumber every parent key gap-free in key order (after its current maximum) and
    carry each new key into every column that references it; write the updated tables
    to a new run folder and return, per table and key column, the rows and how many
    changed value."""
    checkpoint_root(spark)
    original = _all(spark, data_dir)
    tables = dict(original)
    mappings = {}
    for parent, key in PARENT_KEYS:
        mappings[parent] = renumbering(original[parent], key)
        tables = cascade_key_update(tables, parent, mappings[parent])
    run = job_folder(spark, "cascade_key_update", out_root)
    for name, df in tables.items():
        write_table(df, f"{run}/{name}")
    mark_committed(spark, run)
    columns = [(p, k, p) for p, k in PARENT_KEYS] + [(c, col, p) for c, col, p, _ in FOREIGN_KEYS]
    parts = []
    for table, column, parent in columns:
        per_value = original[table].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        summary = (per_value.join(mappings[parent], F.col(column) == F.col("old_key"), "left")
                   .agg(F.sum("n").cast("bigint").alias("rows"),
                        F.sum(F.when(F.col("new_key").isNotNull() & (F.col("new_key") != F.col(column)),
                                     F.col("n")).otherwise(0)).cast("bigint").alias("rows_changed")))
        parts.append(summary.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                                    F.coalesce("rows_changed", F.lit(0)).cast("bigint").alias("rows_changed")))
    return integrity._union(parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Case- and accent-insensitive text keys are compared as
# lower(strip_accents(text)).

def _unique_sql(table: str, keys: list[str]) -> str:
    from tallyspark.sources.schemas import SCHEMAS
    from pyspark.sql.types import StringType as _S
    group = ", ".join(f"lower(strip_accents({k}))" if isinstance(SCHEMAS[table][k].dataType, _S) else k
                      for k in keys)
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return (f"SELECT '{table}' AS table_name, '{'+'.join(keys)}' AS constraint_name, min({text}) AS key_value, "
            f"CAST(count(*) AS BIGINT) AS duplicate_rows FROM (SELECT DISTINCT * FROM {table}) WHERE {nn} "
            f"GROUP BY {group} HAVING count(*) >= 2")


UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _unique_sql(t, keys) for t, key_sets in UNIQUE_KEYS.items() for keys in key_sets)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({col} AS BIGINT) AS missing_value, "
    f"CAST(count(*) AS BIGINT) AS child_rows FROM (SELECT DISTINCT * FROM {c}) x "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pc in FOREIGN_KEYS)

_CHECK_SQL = {
    "branches": {"branch_rates": "tax_rate BETWEEN 0 AND 1 AND service_charge_rate BETWEEN 0 AND 1"},
    "dining_tables": {"seat_capacity": "seat_capacity BETWEEN 1 AND 20"},
    "menu_items": {"menu_price": "base_price >= 0 AND food_cost >= 0",
                   "prep_time": "prep_time_minutes BETWEEN 1 AND 180"},
    "qr_sessions": {"party_size": "party_size BETWEEN 1 AND 20",
                    "session_activity": "last_activity_at >= started_at"},
    "dine_orders": {"order_discount": "discount_amount >= 0"},
    "order_lines": {"line_quantity": "quantity BETWEEN 1 AND 100",
                    "line_price": "unit_price >= 0 AND tax_rate BETWEEN 0 AND 1"},
    "payments": {"payment_amounts": "amount >= 0 AND tip_amount >= 0 AND captured_amount >= 0"},
}


def _first_col(t: str) -> str:
    from tallyspark.sources.schemas import SCHEMAS
    return SCHEMAS[t].fieldNames()[0]


CHECK_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{name}' AS check_name, CAST({_first_col(t)} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE NOT ({pred})"
    for t, spec in _CHECK_SQL.items() for name, pred in spec.items())

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_value, CAST(count(*) AS BIGINT) AS bad_rows "
    f"FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in allowed)}) "
    f"GROUP BY {c}"
    for t, spec in DOMAINS.items() for c, allowed in spec.items())

CASCADE_DELETE_ORDERS_SQL = """WITH req AS (SELECT DISTINCT order_id FROM dine_orders WHERE status = 'CANCELLED'),
b AS (SELECT order_id, count(DISTINCT payment_id) AS n FROM payments GROUP BY order_id),
l AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM order_lines GROUP BY order_id)
SELECT req.order_id, coalesce(b.n, 0) = 0 AS deleted,
  CAST(CASE WHEN coalesce(b.n, 0) = 0 THEN coalesce(l.n, 0) ELSE 0 END AS BIGINT) AS lines_removed,
  CAST(coalesce(b.n, 0) AS BIGINT) AS blocking_payments
FROM req LEFT JOIN b USING (order_id) LEFT JOIN l USING (order_id)"""
