"""Return-policy analytics restated in DuckDB SQL (run date 2026-07-02, so the period of
the category rate is January to June 2026; k = 10; 14-day window)."""

from shoplake.plans.silver_sql import SILVER_CTES
from shoplake.plans.sql_rounding import pct

# Orders containing a group and returned for it: the true-return-rate inputs.
RATE_CTES = SILVER_CTES + """,
pc AS (SELECT DISTINCT product_id, category AS grp FROM s_products WHERE category IS NOT NULL),
pb AS (SELECT DISTINCT product_id, brand AS grp FROM s_products WHERE brand IS NOT NULL),
pa AS (SELECT DISTINCT product_id, '*' AS grp FROM s_products WHERE category IS NOT NULL),
sold AS (SELECT DISTINCT order_id FROM s_orders WHERE status IN ('shipped', 'delivered')),
sold_h1 AS (SELECT DISTINCT order_id FROM s_orders WHERE status IN ('shipped', 'delivered')
            AND order_date >= TIMESTAMP '2026-01-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00'),
flags_cat AS (
  SELECT c.order_id, c.grp, r.order_id IS NOT NULL AS returned
  FROM (SELECT DISTINCT oi.order_id, p.grp FROM s_order_items oi JOIN pc p ON oi.product_id = p.product_id) c
  JOIN sold s ON s.order_id = c.order_id
  LEFT JOIN (SELECT DISTINCT r.order_id, p.grp FROM s_returns r JOIN pc p ON r.product_id = p.product_id) r
    ON r.order_id = c.order_id AND r.grp = c.grp),
flags_brand AS (
  SELECT c.order_id, c.grp, r.order_id IS NOT NULL AS returned
  FROM (SELECT DISTINCT oi.order_id, p.grp FROM s_order_items oi JOIN pb p ON oi.product_id = p.product_id) c
  JOIN sold s ON s.order_id = c.order_id
  LEFT JOIN (SELECT DISTINCT r.order_id, p.grp FROM s_returns r JOIN pb p ON r.product_id = p.product_id) r
    ON r.order_id = c.order_id AND r.grp = c.grp),
flags_all AS (
  SELECT c.order_id, r.order_id IS NOT NULL AS returned
  FROM (SELECT DISTINCT oi.order_id FROM s_order_items oi JOIN pa p ON oi.product_id = p.product_id) c
  JOIN sold s ON s.order_id = c.order_id
  LEFT JOIN (SELECT DISTINCT r.order_id FROM s_returns r JOIN pa p ON r.product_id = p.product_id) r
    ON r.order_id = c.order_id),
rate_cat AS (SELECT grp AS category, count(*) AS orders, count(*) FILTER (WHERE returned) AS returned_orders
             FROM flags_cat GROUP BY grp),
rate_all AS (SELECT count(*) AS all_orders, count(*) FILTER (WHERE returned) AS all_returned FROM flags_all)"""

RETURN_RATE_BY_CATEGORY_SQL = RATE_CTES + f""",
flags_h1 AS (
  SELECT c.order_id, c.grp, r.order_id IS NOT NULL AS returned
  FROM (SELECT DISTINCT oi.order_id, p.grp FROM s_order_items oi JOIN pc p ON oi.product_id = p.product_id) c
  JOIN sold_h1 s ON s.order_id = c.order_id
  LEFT JOIN (SELECT DISTINCT r.order_id, p.grp FROM s_returns r JOIN pc p ON r.product_id = p.product_id) r
    ON r.order_id = c.order_id AND r.grp = c.grp)
SELECT grp AS category, count(*) AS orders, count(*) FILTER (WHERE returned) AS returned_orders,
       {pct("count(*) FILTER (WHERE returned)", "count(*)")} AS return_rate_pct
FROM flags_h1 GROUP BY grp"""

BRAND_RETURN_RATE_SQL = RATE_CTES + f""",
rb AS (SELECT grp AS brand, count(*) AS orders, count(*) FILTER (WHERE returned) AS returned_orders
       FROM flags_brand GROUP BY grp)
SELECT brand, orders, returned_orders, {pct("returned_orders", "orders")} AS return_rate_pct,
       row_number() OVER (ORDER BY CAST(returned_orders AS DOUBLE) / orders DESC, brand) AS rank_no
FROM rb ORDER BY rank_no LIMIT 10"""







WINDOW_TIGHTENING_CANDIDATES_SQL = RATE_CTES + f""",
fo AS (SELECT order_id, min(order_date) AS order_date FROM s_orders GROUP BY order_id
       HAVING min(order_date) IS NOT NULL),
rr AS (SELECT p.grp AS category, r.return_id, r.refund_amount,
              coalesce(r.requested_at > fo.order_date + INTERVAL 336 HOUR, false) AS late
       FROM s_returns r JOIN fo ON r.order_id = fo.order_id JOIN pc p ON r.product_id = p.product_id),
ex AS (SELECT category, sum(refund_amount) AS excluded_refund
       FROM (SELECT DISTINCT category, return_id, refund_amount FROM rr WHERE late) t GROUP BY category),
cnt AS (SELECT category, count(DISTINCT return_id) AS returns,
               count(DISTINCT return_id) FILTER (WHERE late) AS excluded_returns FROM rr GROUP BY category)
SELECT cnt.category, returns, excluded_returns, ex.excluded_refund,
       {pct("rc.returned_orders", "rc.orders")} AS true_rate_pct,
       {pct("ra.all_returned", "ra.all_orders")} AS overall_rate_pct,
       rc.returned_orders * ra.all_orders > ra.all_returned * rc.orders AS above_overall
FROM cnt LEFT JOIN ex ON ex.category = cnt.category LEFT JOIN rate_cat rc ON rc.category = cnt.category
CROSS JOIN rate_all ra"""




CATEGORY_VS_OVERALL_SQL = RATE_CTES + f"""
SELECT category, {pct("returned_orders", "orders")} AS true_rate_pct,
       {pct("all_returned", "all_orders")} AS overall_rate_pct,
       {pct("returned_orders * all_orders - all_returned * orders", "orders * all_orders")} AS diff_pts
FROM rate_cat CROSS JOIN rate_all"""
