"""Reference SQL (DuckDB) for the restaurant jobs, used by the tests.

The current lines are resolved with ``row_number()`` windows over each line's changes
(latest and first row) and filtered ``arg_max`` for the latest non-NULL price and
rate; settled orders, views and reports are then stated over them.
"""

from __future__ import annotations

from tallyspark.plans.sqltext import percent_sql, ratio_sql

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
_COLLECTED = "('CAPTURED', 'PARTIALLY_REFUNDED', 'REFUNDED')"

CURRENT_LINES_CTE = """
ch AS (SELECT DISTINCT * FROM order_lines),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY change_seq DESC) AS rn_last,
                     row_number() OVER (PARTITION BY order_item_id ORDER BY change_seq) AS rn_first FROM ch),
last_row AS (SELECT * FROM ranked WHERE rn_last = 1),
first_row AS (SELECT order_item_id, order_id AS first_order, menu_item_id AS first_item FROM ranked WHERE rn_first = 1),
known AS (SELECT order_item_id,
            arg_max(unit_price, change_seq) FILTER (WHERE unit_price IS NOT NULL) AS price,
            arg_max(tax_rate, change_seq) FILTER (WHERE tax_rate IS NOT NULL) AS rate
          FROM ch GROUP BY order_item_id),
ob AS (SELECT DISTINCT order_id, branch_id FROM dine_orders),
cur0 AS (
  SELECT l.order_item_id, l.order_id, l.menu_item_id, l.quantity, l.item_status,
    CAST(coalesce(k.price, m.base_price, 0) AS DECIMAL(10,2)) AS unit_price,
    CAST(coalesce(k.rate, b.tax_rate, 0) AS DECIMAL(5,4)) AS tax_rate, l.change_seq AS last_change_seq
  FROM last_row l JOIN first_row f USING (order_item_id) JOIN known k USING (order_item_id)
  LEFT JOIN menu_items m ON m.item_id = f.first_item
  LEFT JOIN ob ON ob.order_id = f.first_order
  LEFT JOIN branches b ON b.branch_id = ob.branch_id
  WHERE l.op <> 'DELETE'),
cur1 AS (SELECT *, CAST(round(unit_price * quantity, 2) AS DECIMAL(10,2)) AS line_subtotal FROM cur0),
cur AS (SELECT *, CAST(round(line_subtotal * tax_rate, 2) AS DECIMAL(10,2)) AS line_tax,
               CAST(line_subtotal + CAST(round(line_subtotal * tax_rate, 2) AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS line_total
        FROM cur1)"""

SETTLED_CTE = CURRENT_LINES_CTE + f""",
o AS (SELECT DISTINCT * FROM dine_orders),
ls AS (SELECT order_id, sum(line_subtotal) AS sub, sum(line_tax) AS tax FROM cur
       WHERE item_status <> 'VOIDED' GROUP BY order_id),
cc AS (SELECT order_id, count(DISTINCT change_seq) AS n FROM order_lines GROUP BY order_id),
tot0 AS (SELECT o.*, CAST(coalesce(ls.sub, 0) AS DECIMAL(10,2)) AS subtotal_amount,
           CAST(coalesce(ls.tax, 0) AS DECIMAL(10,2)) AS tax_amount,
           CAST(round(coalesce(ls.sub, 0) * coalesce(b.service_charge_rate, 0), 2) AS DECIMAL(10,2)) AS service_charge_amount,
           CAST(1 + coalesce(cc.n, 0) AS BIGINT) AS version_no
         FROM o LEFT JOIN ls USING (order_id) LEFT JOIN cc USING (order_id)
         LEFT JOIN branches b ON b.branch_id = o.branch_id),
tot AS (SELECT * EXCLUDE (version_no), CAST(greatest(subtotal_amount + tax_amount + service_charge_amount
          - discount_amount, 0) AS DECIMAL(10,2)) AS total_amount, version_no FROM tot0),
p AS (SELECT DISTINCT * FROM payments),
paid AS (SELECT order_id, sum(captured_amount + tip_amount) FILTER (WHERE status IN {_COLLECTED}) AS paid,
                sum(captured_amount) FILTER (WHERE status IN {_COLLECTED}) AS cash,
                sum(tip_amount) FILTER (WHERE status IN {_COLLECTED}) AS tips,
                bool_or(status = 'FAILED') AS failed
         FROM p GROUP BY order_id),
settled AS (SELECT tot.* EXCLUDE (status, completed_at),
   CAST(coalesce(paid.paid, 0) AS DECIMAL(12,2)) AS paid_amount,
   CASE WHEN tot.total_amount > 0 AND coalesce(paid.paid, 0) >= tot.total_amount AND tot.status <> 'CANCELLED'
        THEN 'COMPLETED' ELSE tot.status END AS status,
   CASE WHEN tot.total_amount > 0 AND coalesce(paid.paid, 0) >= tot.total_amount
        THEN coalesce(tot.completed_at, {AS_OF}) ELSE tot.completed_at END AS completed_at,
   paid.cash, paid.tips, coalesce(paid.failed, false) AS failed
  FROM tot LEFT JOIN paid USING (order_id))"""

CURRENT_ORDER_LINES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT order_item_id, order_id, menu_item_id, quantity, item_status, unit_price, tax_rate,
       line_subtotal, line_tax, line_total, last_change_seq FROM cur"""

ORDER_TOTALS_SQL = f"""WITH {SETTLED_CTE}
SELECT order_id, subtotal_amount, tax_amount, service_charge_amount, total_amount, version_no FROM tot"""

PAYMENT_STATUS_REFRESH_SQL = f"""WITH {SETTLED_CTE}
SELECT order_id, total_amount, paid_amount, status, completed_at FROM settled"""

RESTAURANT_REFRESH_SQL = f"""WITH {SETTLED_CTE}
SELECT order_id, branch_id, status, subtotal_amount, tax_amount, service_charge_amount, total_amount,
       version_no, completed_at FROM settled"""

PRICE_ORDER_LINES_SQL = """WITH ins AS (SELECT DISTINCT * FROM order_lines WHERE op = 'INSERT'),
ob AS (SELECT DISTINCT order_id, branch_id FROM dine_orders),
p0 AS (SELECT i.change_seq, i.order_item_id, i.order_id, i.quantity,
         CAST(coalesce(i.unit_price, m.base_price, 0) AS DECIMAL(10,2)) AS unit_price,
         CAST(coalesce(i.tax_rate, b.tax_rate, 0) AS DECIMAL(5,4)) AS tax_rate
       FROM ins i LEFT JOIN menu_items m ON m.item_id = i.menu_item_id
       LEFT JOIN ob ON ob.order_id = i.order_id LEFT JOIN branches b ON b.branch_id = ob.branch_id),
p1 AS (SELECT *, CAST(round(unit_price * quantity, 2) AS DECIMAL(10,2)) AS line_subtotal FROM p0)
SELECT change_seq, order_item_id, order_id, unit_price, tax_rate, line_subtotal,
  CAST(round(line_subtotal * tax_rate, 2) AS DECIMAL(10,2)) AS line_tax,
  CAST(line_subtotal + CAST(round(line_subtotal * tax_rate, 2) AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS line_total
FROM p1"""

BILLABLE_ORDERS_SQL = f"""WITH {SETTLED_CTE}
SELECT order_id, status, total_amount AS amount_due,
  coalesce(completed_at, served_at, placed_at + INTERVAL 45 MINUTE) AS settle_at
FROM tot WHERE status IN ('SERVED', 'COMPLETED') AND total_amount > 0"""

DERIVE_REFUNDS_SQL = f"""SELECT payment_id, order_id,
  CAST(CASE WHEN status = 'REFUNDED' THEN amount ELSE round(amount - captured_amount, 2) END AS DECIMAL(10,2)) AS refund_amount,
  CASE WHEN status = 'REFUNDED' THEN 'Guest complaint - full goodwill refund'
       ELSE 'Item unavailable - partial refund' END AS reason,
  coalesce(paid_at, {AS_OF}) + INTERVAL 5 MINUTE AS processed_at
FROM (SELECT DISTINCT * FROM payments) WHERE status IN ('REFUNDED', 'PARTIALLY_REFUNDED')"""

ASSIGN_ORDER_SEQUENCE_SQL = """SELECT order_id, placed_at,
  CAST(row_number() OVER (ORDER BY placed_at, order_id) AS BIGINT) AS seq_no
FROM (SELECT DISTINCT order_id, placed_at FROM dine_orders)"""

REFERENCE_KEYS_SQL = """SELECT 'ORDER' AS kind, order_id AS entity_id,
  'ORD-' || strftime(placed_at, '%Y%m%d') || '-' ||
    CASE WHEN length(CAST(order_id AS VARCHAR)) >= 6 THEN CAST(order_id AS VARCHAR) ELSE lpad(CAST(order_id AS VARCHAR), 6, '0') END AS reference,
  CAST(NULL AS VARCHAR) AS idem_hash
FROM (SELECT DISTINCT order_id, placed_at FROM dine_orders)
UNION ALL
SELECT 'PAYMENT', payment_id,
  'PAY-' || CASE WHEN length(CAST(order_id AS VARCHAR)) >= 8 THEN CAST(order_id AS VARCHAR) ELSE lpad(CAST(order_id AS VARCHAR), 8, '0') END
    || '-' || CAST(payment_id AS VARCHAR),
  sha256('idem-' || CAST(order_id AS VARCHAR) || '-' || CAST(payment_id AS VARCHAR))
FROM (SELECT DISTINCT payment_id, order_id FROM payments)"""

DAILY_BRANCH_SALES_CTE = SETTLED_CTE + f""",
daily AS (SELECT s.branch_id, b.branch_code, b.name AS branch_name, CAST(s.placed_at AS DATE) AS business_date,
  CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(*) FILTER (WHERE s.status = 'CANCELLED') AS BIGINT) AS cancelled_orders,
  CAST(coalesce(sum(s.subtotal_amount) FILTER (WHERE s.status <> 'CANCELLED'), 0) AS DECIMAL(18,2)) AS net_subtotal,
  CAST(coalesce(sum(s.tax_amount + s.service_charge_amount) FILTER (WHERE s.status <> 'CANCELLED'), 0) AS DECIMAL(18,2)) AS taxes_and_service,
  CAST(coalesce(sum(s.total_amount) FILTER (WHERE s.status <> 'CANCELLED'), 0) AS DECIMAL(18,2)) AS gross_order_value,
  {ratio_sql("sum(s.total_amount) FILTER (WHERE s.status <> 'CANCELLED')", "count(*) FILTER (WHERE s.status <> 'CANCELLED')", 2, 2, 12)} AS avg_ticket_size,
  CAST(coalesce(sum(s.cash), 0) AS DECIMAL(18,2)) AS cash_collected,
  CAST(coalesce(sum(s.tips), 0) AS DECIMAL(18,2)) AS tips_collected,
  {percent_sql("count(*) FILTER (WHERE s.failed)", "count(*)", 2, 7)} AS payment_issue_rate_pct
FROM settled s JOIN branches b ON b.branch_id = s.branch_id
GROUP BY s.branch_id, b.branch_code, b.name, CAST(s.placed_at AS DATE))"""

DAILY_BRANCH_SALES_SQL = f"WITH {DAILY_BRANCH_SALES_CTE} SELECT * FROM daily"

KPI_BOARD_SQL = f"""WITH {DAILY_BRANCH_SALES_CTE}
SELECT business_date, branch_code, total_orders, cancelled_orders, gross_order_value, cash_collected,
  tips_collected, avg_ticket_size, payment_issue_rate_pct
FROM daily WHERE business_date >= CAST({AS_OF} AS DATE) - INTERVAL 7 DAY"""

PERF_CTE = SETTLED_CTE + f""",
pl AS (SELECT c.*, s.branch_id AS order_branch, m.category_name, m.sku, m.name AS item_name, m.food_cost
       FROM cur c JOIN settled s ON s.order_id = c.order_id JOIN menu_items m ON m.item_id = c.menu_item_id
       WHERE c.item_status <> 'VOIDED' AND s.status <> 'CANCELLED'),
perf0 AS (SELECT pl.order_branch AS branch_id, b.branch_code, b.name AS branch_name, pl.category_name,
    pl.menu_item_id AS item_id, pl.sku, pl.item_name,
    CAST(sum(quantity) AS BIGINT) AS units_sold,
    CAST(round(sum(line_subtotal), 2) AS DECIMAL(18,2)) AS gross_sales,
    CAST(round(sum((unit_price - food_cost) * quantity), 2) AS DECIMAL(18,2)) AS gross_margin,
    {ratio_sql("sum(unit_price)", "count(*)", 2, 2, 12)} AS avg_selling_price
  FROM pl JOIN branches b ON b.branch_id = pl.order_branch
  GROUP BY pl.order_branch, b.branch_code, b.name, pl.category_name, pl.menu_item_id, pl.sku, pl.item_name),
perf AS (SELECT *, {percent_sql("gross_sales", "sum(gross_sales) OVER (PARTITION BY branch_id)", 2, 7)} AS revenue_mix_pct,
    CAST(dense_rank() OVER (PARTITION BY branch_id ORDER BY gross_sales DESC) AS INTEGER) AS sales_rank_in_branch
  FROM perf0)"""

MENU_ITEM_PERFORMANCE_SQL = f"WITH {PERF_CTE} SELECT * FROM perf"

MENU_REPRICE_SHORTLIST_SQL = f"""WITH {PERF_CTE}
SELECT branch_code, category_name, item_name, item_id, units_sold, gross_sales, gross_margin, revenue_mix_pct,
  sales_rank_in_branch FROM perf
WHERE gross_sales > 0 AND revenue_mix_pct >= 3.0 AND gross_margin < 0.58 * gross_sales"""

STAR_ITEMS_SQL = f"""WITH {PERF_CTE}
SELECT branch_code, item_id, item_name, units_sold, gross_sales, gross_margin,
  {percent_sql("gross_margin", "gross_sales", 2, 10)} AS margin_pct FROM perf
WHERE units_sold >= 30 AND gross_sales > 0 AND gross_margin >= 0.62 * gross_sales"""

HOURLY_CTE = SETTLED_CTE + """,
sess AS (SELECT q.*, t.branch_id, b.branch_code, b.name AS branch_name FROM qr_sessions q
         JOIN dining_tables t ON t.table_id = q.table_id JOIN branches b ON b.branch_id = t.branch_id),
per_sess AS (SELECT session_id, count(*) AS n_orders,
               sum(total_amount) FILTER (WHERE status <> 'CANCELLED') AS live_value
             FROM settled GROUP BY session_id),
hourly AS (SELECT s.branch_id, s.branch_code, s.branch_name, CAST(s.started_at AS DATE) AS business_date,
    CAST(hour(s.started_at) AS INTEGER) AS hour_of_day,
    CAST(count(*) AS BIGINT) AS qr_scans,
    CAST(count(*) FILTER (WHERE s.status = 'ACTIVE') AS BIGINT) AS currently_active_sessions,
    CAST(coalesce(sum(ps.n_orders), 0) AS BIGINT) AS orders_created,
    CAST(round(coalesce(sum(ps.live_value), 0), 2) AS DECIMAL(18,2)) AS order_value
  FROM sess s LEFT JOIN per_sess ps ON ps.session_id = s.session_id
  GROUP BY s.branch_id, s.branch_code, s.branch_name, CAST(s.started_at AS DATE), hour(s.started_at))"""

HOURLY_DEMAND_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"

PEAK_HOURS_SQL = f"""WITH {HOURLY_CTE}
SELECT branch_code, hour_of_day, CAST(sum(qr_scans) AS BIGINT) AS scans, CAST(sum(orders_created) AS BIGINT) AS orders,
  CAST(round(sum(order_value), 2) AS DECIMAL(18,2)) AS revenue FROM hourly GROUP BY branch_code, hour_of_day"""

TURNOVER_CTE = SETTLED_CTE + f""",
per_sess AS (SELECT session_id, sum(total_amount) FILTER (WHERE status <> 'CANCELLED') AS live_value
             FROM settled GROUP BY session_id),
sm AS (SELECT q.session_id, q.table_id,
         date_sub('minute', q.started_at, coalesce(q.closed_at, {AS_OF})) AS mins, ps.live_value
       FROM qr_sessions q LEFT JOIN per_sess ps ON ps.session_id = q.session_id),
pt AS (SELECT table_id, count(*) AS n, sum(mins) AS sum_min, max(mins) AS max_min, sum(live_value) AS rev
       FROM sm GROUP BY table_id),
turnover AS (SELECT t.branch_id, b.branch_code, t.table_id, t.table_number, t.zone,
    CAST(coalesce(pt.n, 0) AS BIGINT) AS sessions_count,
    {ratio_sql("pt.sum_min", "pt.n", 1, 0, 10)} AS avg_session_minutes,
    CAST(pt.max_min AS DECIMAL(10,1)) AS max_session_minutes,
    CAST(round(coalesce(pt.rev, 0), 2) AS DECIMAL(18,2)) AS total_revenue,
    {ratio_sql("coalesce(pt.rev, 0)", "pt.n", 2, 2, 12)} AS revenue_per_session
  FROM dining_tables t JOIN branches b ON b.branch_id = t.branch_id LEFT JOIN pt ON pt.table_id = t.table_id)"""

TABLE_TURNOVER_SQL = f"WITH {TURNOVER_CTE} SELECT * FROM turnover"

TABLE_PRODUCTIVITY_SQL = f"""WITH {TURNOVER_CTE}
SELECT branch_code, table_id, table_number, zone, sessions_count, avg_session_minutes, total_revenue,
  revenue_per_session FROM turnover"""

FUNNEL_CTE = f"""funnel AS (SELECT CAST(created_at AS DATE) AS business_date, method, provider,
    CAST(count(*) AS BIGINT) AS payment_attempts,
    CAST(count(*) FILTER (WHERE status = 'CAPTURED') AS BIGINT) AS captured_count,
    CAST(count(*) FILTER (WHERE status = 'PARTIALLY_REFUNDED') AS BIGINT) AS partially_refunded_count,
    CAST(count(*) FILTER (WHERE status = 'REFUNDED') AS BIGINT) AS refunded_count,
    CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count,
    CAST(round(coalesce(sum(captured_amount + tip_amount) FILTER (WHERE status IN {_COLLECTED}), 0), 2) AS DECIMAL(18,2)) AS net_collected_amount,
    {percent_sql("count(*) FILTER (WHERE status = 'FAILED')", "count(*)", 2, 7)} AS failure_rate_pct
  FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2, 3)"""

PAYMENT_FUNNEL_SQL = f"WITH {FUNNEL_CTE} SELECT * FROM funnel"

PAYMENT_RELIABILITY_SQL = f"""WITH {FUNNEL_CTE}
SELECT method, provider, CAST(sum(payment_attempts) AS BIGINT) AS attempts, CAST(sum(failed_count) AS BIGINT) AS failures,
  {percent_sql("sum(failed_count)", "sum(payment_attempts)", 2, 7)} AS fail_rate_pct,
  CAST(round(sum(net_collected_amount), 2) AS DECIMAL(18,2)) AS net_collected
FROM funnel WHERE business_date >= CAST({AS_OF} AS DATE) - INTERVAL 30 DAY GROUP BY method, provider"""

REPEAT_CUSTOMERS_SQL = f"""WITH {SETTLED_CTE}
SELECT q.customer_id, CAST(count(*) AS BIGINT) AS visit_count,
  {ratio_sql("sum(s.total_amount)", "count(*)", 2, 2, 12)} AS avg_order_value,
  CAST(round(sum(s.total_amount), 2) AS DECIMAL(18,2)) AS lifetime_value
FROM settled s JOIN qr_sessions q ON q.session_id = s.session_id
WHERE q.customer_id IS NOT NULL AND s.status <> 'CANCELLED'
GROUP BY q.customer_id HAVING count(*) >= 3 ORDER BY lifetime_value DESC, q.customer_id LIMIT 25"""

SESSION_CONVERSION_SQL = f"""SELECT b.branch_code, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE o.session_id IS NOT NULL) AS BIGINT) AS sessions_with_order,
  {percent_sql("count(*) FILTER (WHERE o.session_id IS NOT NULL)", "count(*)", 2, 7)} AS conversion_rate_pct
FROM qr_sessions q JOIN dining_tables t ON t.table_id = q.table_id JOIN branches b ON b.branch_id = t.branch_id
LEFT JOIN (SELECT DISTINCT session_id FROM dine_orders) o ON o.session_id = q.session_id
GROUP BY b.branch_code"""
