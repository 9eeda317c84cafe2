"""Analyst-report sections restated in DuckDB SQL (run date 2026-07-02: months January to
June 2026, this quarter April to June, last quarter January to March)."""

from shoplake.plans.policy_sql import RATE_CTES
from shoplake.plans.sql_rounding import cents, pct, ratio

_MONTHS = ", ".join(f"DATE '2026-{m:02d}-01'" for m in range(1, 7))

CATEGORY_RETURN_TREND_SQL = RATE_CTES + f""",
sold_m AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM s_orders
           WHERE status IN ('shipped', 'delivered')
             AND order_date >= TIMESTAMP '2026-01-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00'),
fm AS (
  SELECT s.month, c.grp AS category, c.order_id, r.order_id IS NOT NULL AS returned
  FROM (SELECT DISTINCT oi.order_id, p.grp FROM s_order_items oi JOIN pc p ON oi.product_id = p.product_id) c
  JOIN sold_m s ON s.order_id = c.order_id
  LEFT JOIN (SELECT DISTINCT r.order_id, p.grp FROM s_returns r JOIN pc p ON r.product_id = p.product_id) r
    ON r.order_id = c.order_id AND r.grp = c.grp),
counts AS (SELECT category, month, count(*) AS orders, count(*) FILTER (WHERE returned) AS returned_orders
           FROM fm GROUP BY ALL),
grid AS (SELECT DISTINCT c.category, m.month FROM counts c CROSS JOIN (SELECT unnest([{_MONTHS}]) AS month) m),
full_grid AS (
  SELECT g.category, g.month, coalesce(c.orders, 0) AS orders, coalesce(c.returned_orders, 0) AS returned_orders
  FROM grid g LEFT JOIN counts c ON c.category = g.category AND c.month = g.month),
lagged AS (
  SELECT *, lag(orders) OVER (PARTITION BY category ORDER BY month) AS p_orders,
         lag(returned_orders) OVER (PARTITION BY category ORDER BY month) AS p_returned
  FROM full_grid)
SELECT category, month, orders, returned_orders, {pct("returned_orders", "orders")} AS return_rate_pct,
       CASE WHEN orders > 0 AND p_orders > 0
            THEN {pct("returned_orders * p_orders - p_returned * orders", "orders * p_orders")} END AS change_pts,
       coalesce(orders > 0 AND p_orders > 0 AND p_returned > 0
                AND 10 * returned_orders * p_orders >= 14 * p_returned * orders, false) AS spike
FROM lagged"""




DEADLINE_CLUSTERING_SQL = RATE_CTES + f""",
fo AS (SELECT order_id, min(order_date) AS order_date FROM s_orders GROUP BY order_id
       HAVING min(order_date) IS NOT NULL),
r AS (SELECT DISTINCT return_id, order_id, product_id, CAST(requested_at AS DATE) AS requested FROM s_returns WHERE requested_at IS NOT NULL),
w AS (SELECT DISTINCT product_id, category, return_window_days FROM s_products
      WHERE category IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT w.category, r.return_id, w.return_window_days,
                 date_diff('day', CAST(fo.order_date AS DATE), r.requested) AS days
          FROM r JOIN fo ON fo.order_id = r.order_id JOIN w ON w.product_id = r.product_id)
SELECT category, count(DISTINCT return_id) AS returns, {ratio("sum(days)", "count(days)", 1)} AS avg_days_to_request,
       {pct("count(*) FILTER (WHERE days BETWEEN return_window_days - 2 AND return_window_days)",
            "count(return_window_days)")} AS last3_share_pct
FROM pairs GROUP BY category"""
