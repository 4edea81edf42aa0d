"""Retail order lines: date repair and sales, discount, segment and employee reports.

Input is one denormalised row per order line (``store_lines``).  Rows sharing a
``row_id`` are copies of one line, so every report first keeps one row per row_id
(a shuffle on row_id, where copies are few).  Order and ship dates arrive as text in
two layouts and are repaired into dates before any date-based report.

Money is exact: sums stay decimal and every ratio is rounded once from exact operands
(:mod:`tallyspark.functions.exact`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DateType, DecimalType

from tallyspark.functions.dates import RETAIL_DATE_FORMATS, first_date
from tallyspark.functions.exact import percent, round_money, round_ratio
from tallyspark.functions.text import is_blank
from tallyspark.plans.sqltext import percent_sql, ratio_sql
from tallyspark.session import job_folder
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import read_table

# Columns of the repaired line table, in order.
LINE_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "customer_id", "segment",
                "product_id", "category", "id_employee", "sales", "discount", "profit"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per row_id (rows sharing a row_id are identical copies)."""
    return lines.dropDuplicates(["row_id"])


def repair_date(lines: DataFrame, col: str) -> F.Column:
    """Text as month/day/year, else year/day/month, else NULL; typed dates pass."""
    if isinstance(lines.schema[col].dataType, DateType):
        return F.col(col)
    return first_date(F.col(col), RETAIL_DATE_FORMATS)


def standardize_order_dates(lines: DataFrame) -> DataFrame:
    """One row per row_id with order_date and ship_date as real dates.

    ISO text such as 2016-12-05 matches neither layout and becomes NULL.  Already-typed date columns pass through unchanged, so running
    the repair on its own output is harmless.
    """
    d = distinct_lines(lines)
    return d.select(*[repair_date(d, c).alias(c) if c in ("order_date", "ship_date") else F.col(c)
                      for c in LINE_COLUMNS])


def quarterly_sales(repaired: DataFrame, category: str = "Furnishings") -> DataFrame:
    """Sales per calendar quarter of one category, labelled like 'Q4-2017'.

    Lines without an order date form one group with a NULL quarter, sorted first.
    """
    return (repaired.filter(F.col("category") == F.lit(category))
            .groupBy(F.year("order_date").alias("y"), F.quarter("order_date").alias("q"))
            .agg(round_money(F.sum("sales")).alias("total_sales"))
            .orderBy(F.col("y").asc_nulls_first(), F.col("q").asc_nulls_first())
            .select(F.concat(F.lit("Q"), F.col("q").cast("string"), F.lit("-"),
                             F.lpad(F.col("y").cast("string"), 4, "0")).alias("quarter"),
                    "total_sales"))


def discount_level(c: str = "discount") -> F.Column:
    """Discount bands on exact decimals; NULL and negative discounts fall to 'High'."""
    x = F.col(c)
    return (F.when(x == 0, F.lit("No Discount"))
            .when((x > 0) & (x <= F.lit(0.2).cast("decimal(4,2)")), F.lit("Low Discount"))
            .when((x > F.lit(0.2).cast("decimal(4,2)")) & (x <= F.lit(0.5).cast("decimal(4,2)")),
                  F.lit("Medium Discount"))
            .otherwise(F.lit("High Discount")))


def discount_impact(lines: DataFrame) -> DataFrame:
    """Distinct orders and total profit per category and discount band."""
    return (distinct_lines(lines)
            .groupBy("category", discount_level().alias("discount_level"))
            .agg(F.count_distinct("order_id").cast("bigint").alias("num_order"),
                 round_money(F.sum("profit")).alias("total_profit"))
            .orderBy("category", "discount_level"))


def segment_top_categories(lines: DataFrame, k: int = 2) -> DataFrame:
    """Per segment, dense ranks of categories by sales and by profit; keep profit
    rank <= k (ties included).  The windows run over the aggregated
    (segment, category) rows, one partition per segment."""
    per = (distinct_lines(lines).groupBy("segment", "category")
           .agg(F.sum("sales").alias("s"), F.sum("profit").alias("p")))
    w_sales = Window.partitionBy("segment").orderBy(F.col("s").desc())
    w_profit = Window.partitionBy("segment").orderBy(F.col("p").desc())
    return (per.select("segment", "category",
                       F.dense_rank().over(w_sales).cast("int").alias("sales_rank"),
                       F.dense_rank().over(w_profit).cast("int").alias("profit_rank"))
            .filter(F.col("profit_rank") <= k))


def employee_profit_share(lines: DataFrame) -> DataFrame:
    """Profit per employee and category (2 dp) and its share of the employee's total
    of those rounded values; NULL when that total is 0."""
    per = (distinct_lines(lines).groupBy("id_employee", "category")
           .agg(round_money(F.sum("profit")).alias("rounded_total_profit")))
    total = F.sum("rounded_total_profit").over(Window.partitionBy("id_employee"))
    return (per.withColumn("profit_percentage",
                           percent("rounded_total_profit", total, 2, precision=18))
            .orderBy(F.col("id_employee").asc_nulls_first(),
                     F.col("profit_percentage").desc_nulls_last()))


def _ratio(profit: F.Column, sales: F.Column) -> F.Column:
    """profit / sales to 2 dp; 0.00 when sales sum to 0."""
    return F.when(sales == 0, F.lit(0).cast(DecimalType(10, 2))).otherwise(
        round_ratio(profit, sales, 2, 4, 10))


def employee_profit_ratio(lines: DataFrame) -> DataFrame:
    """Profitability ratio for every (known employee, known category) pair.

    Every employee gets the list of categories (a small, fixed assortment), and the pairs
    are left-joined to their sums, so pairs with no lines get NULL.
    """
    d = distinct_lines(lines)
    sums = (d.filter(F.col("id_employee").isNotNull() & F.col("category").isNotNull())
            .groupBy("id_employee", "category")
            .agg(F.sum("profit").alias("p"), F.sum("sales").alias("s")))
    categories = lines.agg(F.collect_set("category")).scalar()
    grid = (lines.select("id_employee").filter("id_employee is not null").distinct()
            .withColumn("categories", categories)
            .select("id_employee", F.explode("categories").alias("category")))
    return (grid.join(sums, ["id_employee", "category"], "left")
            .select("id_employee", "category",
                    _ratio(F.col("p"), F.col("s")).alias("profitability_ratio")))


def segment_category_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of categories bought by the same customers of a segment, with their lift.

    Customers who bought the same categories are counted together before the pairs are
    formed, so the work grows with the different baskets, not with the customers.
    """
    baskets = (lines.filter("segment is not null and customer_id is not null")
               .groupBy("segment", "customer_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
               .groupBy("segment", "categories").agg(F.count(F.lit(1)).alias("n")))
    everyone = baskets.groupBy("segment").agg(F.sum("n").alias("customers"))
    buyers = (baskets.select("segment", F.explode("categories").alias("category"), "n")
              .groupBy("segment", "category").agg(F.sum("n").alias("n")))
    pairs = (baskets.select("segment", "categories", F.posexplode("categories").alias("i", "category_a"), "n")
             .select("segment", "category_a", "n",
                     F.explode(F.slice("categories", F.col("i") + 2, F.size("categories"))).alias("category_b"))
             .groupBy("segment", "category_a", "category_b").agg(F.sum("n").alias("customers_both")))
    return (pairs.join(buyers.toDF("segment", "category_a", "customers_a"), ["segment", "category_a"])
            .join(buyers.toDF("segment", "category_b", "customers_b"), ["segment", "category_b"])
            .join(everyone, "segment")
            .select("segment", "category_a", "category_b", "customers_both", "customers_a", "customers_b",
                    round_ratio(F.col("customers_both") * F.col("customers"),
                                F.col("customers_a") * F.col("customers_b"), 4, 0, 18).alias("lift")))


def employee_category_report(lines: DataFrame) -> DataFrame:
    """Sales, profit and ratio per employee and category; NULL ratio for a NULL key."""
    per = (distinct_lines(lines).groupBy("id_employee", "category")
           .agg(F.sum("sales").alias("s"), F.sum("profit").alias("p")))
    known = F.col("id_employee").isNotNull() & F.col("category").isNotNull()
    return (per.select("id_employee", "category",
                       round_money("s").alias("total_sales"),
                       round_money("p").alias("total_profit"),
                       F.when(known, _ratio(F.col("p"), F.col("s"))).alias("profitability_ratio"))
            .orderBy(F.col("id_employee").asc_nulls_first(),
                     F.col("profitability_ratio").desc_nulls_last()))


def employee_revenue(repaired: DataFrame, employee: int = 3,
                     start: dt.date = dt.date(2016, 12, 1),
                     end: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    """Sales and profit of one employee between two order dates, inclusive; always one
    row (NULLs when nothing matches)."""
    return (repaired.filter((F.col("id_employee") == employee)
                            & F.col("order_date").between(F.lit(start), F.lit(end)))
            .agg(round_money(F.sum("sales")).alias("total_sales"),
                 round_money(F.sum("profit")).alias("total_profit")))


def products_per_category(lines: DataFrame) -> DataFrame:
    """Distinct products per category (a NULL category is its own group)."""
    return (lines.groupBy("category")
            .agg(F.count_distinct("product_id").cast("bigint").alias("product_count")))


def missing_order_dates(lines: DataFrame) -> DataFrame:
    """Lines, lines with a blank order-date text, and lines with no date after repair."""
    d = distinct_lines(lines)
    repaired = repair_date(d, "order_date")
    raw_blank = (F.col("order_date").isNull() if isinstance(d.schema["order_date"].dataType, DateType)
                 else is_blank("order_date"))
    return d.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                 F.count_if(raw_blank).cast("bigint").alias("raw_missing"),
                 F.count_if(repaired.isNull()).cast("bigint").alias("repaired_missing"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_lines")


def standardize_order_dates_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Repair the dates and write the repaired line table (dates typed in place of
    the text) to a new run folder; returns the table as written."""
    run = job_folder(spark, "standardize_order_dates", out_root)
    return publish(spark, run, "store_lines", standardize_order_dates(_lines(spark, data_dir)))


def quarterly_sales_job(spark: SparkSession, data_dir: str, category: str = "Furnishings") -> DataFrame:
    # Copies of a row_id are identical, so filtering before the dedupe is safe; it
    # lets the filter reach the Parquet scan and shrinks the dedupe shuffle.
    lines = _lines(spark, data_dir).filter(F.col("category") == F.lit(category))
    return quarterly_sales(standardize_order_dates(lines), category)


def discount_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_impact(_lines(spark, data_dir))


def segment_top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_top_categories(_lines(spark, data_dir))


def employee_profit_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_profit_share(_lines(spark, data_dir))


def employee_profit_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_profit_ratio(_lines(spark, data_dir))


def segment_category_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_category_pairs(read_table(spark, data_dir, "store_lines"))


def employee_category_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_category_report(_lines(spark, data_dir))


def employee_revenue_job(spark: SparkSession, data_dir: str, employee: int = 3) -> DataFrame:
    lines = _lines(spark, data_dir).filter(F.col("id_employee") == employee)
    return employee_revenue(standardize_order_dates(lines), employee)


def products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_per_category(_lines(spark, data_dir))


def missing_order_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_order_dates(_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return, used by the tests.

_DEDUPED = "(SELECT DISTINCT ON (row_id) * FROM store_lines ORDER BY row_id)"

_REPAIRED = f"""(SELECT row_id, order_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS md,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
         THEN try_strptime(order_date, '%Y/%d/%m')::DATE END AS yd,
    coalesce(md, yd) AS order_date, category, id_employee, sales, profit
  FROM {_DEDUPED})"""

QUARTERLY_SALES_SQL = f"""
SELECT 'Q' || quarter(order_date) || '-' || lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS quarter,
       CAST(round(sum(sales), 2) AS DECIMAL(18,2)) AS total_sales
FROM {_REPAIRED} r WHERE category = 'Furnishings'
GROUP BY year(order_date), quarter(order_date)
"""

DISCOUNT_IMPACT_SQL = f"""
SELECT category,
  CASE WHEN discount = 0 THEN 'No Discount'
       WHEN discount > 0 AND discount <= 0.2 THEN 'Low Discount'
       WHEN discount > 0.2 AND discount <= 0.5 THEN 'Medium Discount'
       ELSE 'High Discount' END AS discount_level,
  CAST(count(DISTINCT order_id) AS BIGINT) AS num_order,
  CAST(round(sum(profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM {_DEDUPED} d GROUP BY 1, 2
"""

SEGMENT_TOP_CATEGORIES_SQL = f"""
SELECT segment, category, sales_rank, profit_rank FROM (
  SELECT segment, category,
    CAST(dense_rank() OVER (PARTITION BY segment ORDER BY sum(sales) DESC) AS INTEGER) AS sales_rank,
    CAST(dense_rank() OVER (PARTITION BY segment ORDER BY sum(profit) DESC) AS INTEGER) AS profit_rank
  FROM {_DEDUPED} d GROUP BY segment, category) t
WHERE profit_rank <= 2
"""

EMPLOYEE_PROFIT_SHARE_SQL = f"""
WITH per AS (
  SELECT id_employee, category, CAST(round(sum(profit), 2) AS DECIMAL(18,2)) AS r
  FROM {_DEDUPED} d GROUP BY 1, 2),
tot AS (SELECT *, sum(r) OVER (PARTITION BY id_employee) AS t FROM per)
SELECT id_employee, category, r AS rounded_total_profit,
  {percent_sql("r", "t", 2, 18)} AS profit_percentage
FROM tot
"""

_RATIO_SQL = f"""CASE WHEN s = 0 THEN CAST(0 AS DECIMAL(10,2)) ELSE {ratio_sql("p", "s", 2, 4, 10)} END"""

EMPLOYEE_PROFIT_RATIO_SQL = f"""
WITH d AS {_DEDUPED},
per AS (SELECT id_employee, category, sum(profit) AS p, sum(sales) AS s FROM d
        WHERE id_employee IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT e.id_employee, c.category
         FROM (SELECT DISTINCT id_employee FROM d WHERE id_employee IS NOT NULL) e,
              (SELECT DISTINCT category FROM d WHERE category IS NOT NULL) c)
SELECT g.id_employee, g.category, {_RATIO_SQL} AS profitability_ratio
FROM grid g LEFT JOIN per USING (id_employee, category)
"""

EMPLOYEE_CATEGORY_REPORT_SQL = f"""
SELECT id_employee, category,
  CAST(round(s, 2) AS DECIMAL(18,2)) AS total_sales,
  CAST(round(p, 2) AS DECIMAL(18,2)) AS total_profit,
  CASE WHEN id_employee IS NOT NULL AND category IS NOT NULL THEN {_RATIO_SQL} END AS profitability_ratio
FROM (SELECT id_employee, category, sum(sales) AS s, sum(profit) AS p
      FROM {_DEDUPED} d GROUP BY 1, 2) t
"""

EMPLOYEE_REVENUE_SQL = f"""
SELECT CAST(round(sum(sales), 2) AS DECIMAL(18,2)) AS total_sales,
       CAST(round(sum(profit), 2) AS DECIMAL(18,2)) AS total_profit
FROM {_REPAIRED} r
WHERE id_employee = 3 AND order_date BETWEEN DATE '2016-12-01' AND DATE '2016-12-31'
"""

PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
FROM store_lines GROUP BY category
"""

MISSING_ORDER_DATES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE d.order_date IS NULL OR regexp_full_match(d.order_date, '\\s*'))
       AS BIGINT) AS raw_missing,
  CAST(count(*) FILTER (WHERE r.order_date IS NULL) AS BIGINT) AS repaired_missing
FROM {_DEDUPED} d JOIN {_REPAIRED} r USING (row_id)
"""


def _repair_sql(c: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y')::DATE END, "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN try_strptime({c}, '%Y/%d/%m')::DATE END)")


STANDARDIZE_ORDER_DATES_SQL = f"""
SELECT row_id, order_id, {_repair_sql('order_date')} AS order_date, {_repair_sql('ship_date')} AS ship_date,
  customer_id, segment, product_id, category, id_employee, sales, discount, profit
FROM {_DEDUPED} d
"""
