"""Taking in new and changed sessions and orders from a list of requests.

A database would apply the requests one after another.  Whether one is refused needs no
such loop: a request for a row that does not exist yet must bring, or leave to a default,
every required column; once a row is stored, only an explicit NULL in a required column is
refused.  So a running flag says from which request on a row exists, and the latest value
that an accepted request supplied decides each column.  Both are windows that stream
through the requests of one row in their order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyspark.session import cut_lineage, job_folder
from tallyspark.sources.sinks import mark_committed, write_table
from tallyspark.sources.tables import read_table


@dataclass(frozen=True)
class Intake:
    """How requests for one table are taken in."""

    key: str
    required: tuple[str, ...]
    opened: str
    defaults: dict[str, object] = field(default_factory=dict)
    #: Columns that default to the time a request was received.
    stamped: tuple[str, ...] = ()


INTAKES = {
    "qr_sessions": Intake("session_id", ("session_token", "table_id", "party_size", "status", "started_at"), "started_at",
                          {"status": "ACTIVE"}, ("started_at", "last_activity_at")),
    "dine_orders": Intake("order_id", ("order_number", "session_id", "table_id", "branch_id", "status", "placed_at",
                                       "discount_amount"), "placed_at",
                          {"status": "PLACED", "discount_amount": Decimal("0.00")}, ("placed_at",)),
}


def judge_requests(stored: DataFrame, requests: DataFrame, intake: Intake) -> DataFrame:
    """Each distinct request that names a row, with the stored row as it was before all of
    them, whether it is ``accepted``, ``inserted`` the row or ``changed`` a value, and the
    value it sets for each column (``new``; null where it sets none)."""
    key, stamps = intake.key, ("created_at", "updated_at")
    columns = [c for c in stored.columns if c != key and c not in stamps]
    supplied = [c for c in columns if c in requests.columns]
    asked = requests.filter(F.col(key).isNotNull()).dropDuplicates(["request_seq"])
    before = (stored.join(asked.select(key).distinct(), key, "left_semi").dropDuplicates([key])
              .select(key, F.struct(*columns, *stamps).alias("stored")))
    asked = asked.join(before, key, "left")

    def gives(c: str) -> Column:
        return F.coalesce(F.array_contains("given", c), F.lit(False)) if c in supplied else F.lit(False)

    def default(c: str) -> Column:
        value = F.col("received_at") if c in intake.stamped else F.lit(intake.defaults.get(c))
        return value.cast(stored.schema[c].dataType)

    def every(conditions: list[Column]) -> Column:
        return reduce(lambda a, b: a & b, conditions)

    complete = every([F.when(gives(c), F.col(c).isNotNull())
                      .otherwise(F.when(F.col("stored").isNotNull(), F.col("stored")[c]).otherwise(default(c)).isNotNull())
                      for c in intake.required])
    harmless = every([~gives(c) | F.col(c).isNotNull() for c in intake.required])
    in_order = Window.partitionBy(key).orderBy("request_seq")
    until_now, until_then = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    judged = (asked.withColumn("accepted", harmless & F.max(complete).over(until_now))
              .withColumn("inserted", F.col("accepted") & F.col("stored").isNull()
                          & ~F.coalesce(F.max("accepted").over(until_then), F.lit(False))))
    def value(c: str) -> Column:
        return F.when(gives(c), F.col(c)).otherwise(default(c)) if c in supplied else default(c)

    new = {c: F.when(F.col("accepted") & (gives(c) | F.col("inserted")), F.struct(value(c).alias("value"))) for c in columns}
    judged = judged.withColumn("new", F.struct(*[v.alias(c) for c, v in new.items()]))
    differs = [F.col("new")[c].isNotNull() & ~F.col("new")[c]["value"].eqNullSafe(
        F.coalesce(F.last(F.col("new")[c], ignorenulls=True).over(until_then), F.struct(F.col("stored")[c].alias("value")))["value"])
        for c in supplied]
    return judged.withColumn("changed", F.col("inserted") | reduce(lambda a, b: a | b, differs))


def resulting_rows(judged: DataFrame, stored: DataFrame, intake: Intake) -> DataFrame:
    """One row for each requested id: the columns of ``stored`` (all null if it was never
    stored), ``exists`` and ``refused_requests``."""
    def latest(condition: Column, value: Column) -> Column:
        return F.max(F.when(condition, F.struct("request_seq", value.alias("value"))))["value"]

    columns = [c for c in stored.columns if c not in (intake.key, "created_at", "updated_at")]
    new = F.col("new")
    found = judged.groupBy(intake.key).agg(
        F.any_value("stored").alias("stored"), F.max("accepted").alias("any_accepted"),
        F.count_if(~F.col("accepted")).alias("refused_requests"),
        *[F.max(F.when(new[c].isNotNull(), F.struct("request_seq", new[c]["value"].alias("value")))).alias(f"new_{c}") for c in columns],
        latest(F.col("inserted"), F.col("received_at")).alias("inserted_at"),
        latest(F.col("changed"), F.col("received_at")).alias("changed_at"))
    values = {c: F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}")["value"]).otherwise(F.col("stored")[c]) for c in columns}
    values |= {intake.key: F.col(intake.key), "created_at": F.coalesce(F.col("stored.created_at"), "inserted_at"),
               "updated_at": F.coalesce("changed_at", F.col("stored.updated_at"))}
    return found.select(*[values[c].alias(c) for c in stored.columns],
                        (F.col("stored").isNotNull() | F.col("any_accepted")).alias("exists"), "refused_requests")


def visit_intake_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply all requests to the sessions and orders.

    Both tables are written anew with the requests applied, and the refused requests to a
    table of their own.  Returns what became of each requested row."""
    requests = read_table(spark, data_dir, "incoming_rows")
    run = job_folder(spark, "visit_intake", out_root)
    reports, refused = [], []
    for table, intake in INTAKES.items():
        stored = read_table(spark, data_dir, table)
        judged = cut_lineage(judge_requests(stored, requests.filter(F.col("table_name") == table), intake))
        rows = cut_lineage(resulting_rows(judged, stored, intake))
        write_table(stored.join(rows, intake.key, "left_anti").unionByName(rows.filter("exists").select(*stored.columns)), f"{run}/{table}")
        refused.append(judged.filter(~F.col("accepted")).select(*requests.columns))
        reports.append(rows.select(F.lit(table).alias("table_name"), F.col(intake.key).alias("row_id"), "refused_requests",
                                   "status", F.col(intake.opened).alias("opened_at"), "created_at", "updated_at"))
    write_table(refused[0].unionByName(refused[1]), f"{run}/refused_requests")
    path = write_table(reports[0].unionByName(reports[1]), f"{run}/report")
    mark_committed(spark, run)
    return spark.read.parquet(path)
