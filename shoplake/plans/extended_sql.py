"""Extended operators restated in DuckDB SQL over the feed tables."""

from shoplake.plans.silver_sql import SILVER_CTES
from shoplake.plans.sql_rounding import cents, pct, ratio

_NEWEST_PRODUCT = """
newest_product AS (
  SELECT product_id, product_name, category, sku FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_mod_time DESC, source_file DESC,
           product_name DESC NULLS LAST, category DESC NULLS LAST, sku DESC NULLS LAST) AS rn
    FROM b_products WHERE product_id IS NOT NULL) t WHERE rn = 1)"""

ORDER_LINE_ITEMS_SQL = SILVER_CTES + "," + _NEWEST_PRODUCT + """,
lines AS (SELECT oi.*, p.product_name, p.category, p.sku FROM s_order_items oi
          LEFT JOIN newest_product p ON p.product_id = oi.product_id),
per_order AS (
  SELECT order_id, count(*) AS line_count, sum(line_total) AS lines_total,
         list(struct_pack(product_name := product_name, category := category, quantity := quantity,
                          unit_price := unit_price, discount_amount := discount_amount, line_total := line_total,
                          sku := sku, order_item_id := order_item_id)
              ORDER BY order_item_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
                       quantity NULLS FIRST, unit_price NULLS FIRST, discount_amount NULLS FIRST,
                       line_total NULLS FIRST, sku NULLS FIRST) AS lines
  FROM lines GROUP BY order_id)
SELECT o.order_id, coalesce(p.line_count, 0) AS line_count, p.lines_total, coalesce(p.lines, []) AS lines
FROM (SELECT DISTINCT order_id FROM s_orders) o LEFT JOIN per_order p ON p.order_id = o.order_id"""

_POLICY = """
pol AS (
  SELECT category, policy_window, restocking_fee_pct, is_final_sale FROM (
    SELECT product_category AS category, return_window_days AS policy_window, restocking_fee_pct, is_final_sale,
           row_number() OVER (PARTITION BY product_category ORDER BY return_window_days DESC NULLS LAST,
             restocking_fee_pct DESC NULLS LAST, is_final_sale DESC NULLS LAST, conditions_text DESC NULLS LAST,
             reason_code DESC NULLS LAST, reason_label DESC NULLS LAST) AS rn
    FROM b_return_policy WHERE product_category IS NOT NULL) t WHERE rn = 1)"""

POLICY_ELIGIBILITY_SQL = SILVER_CTES + "," + _POLICY + f""",
filed AS (SELECT DISTINCT order_item_id FROM s_returns WHERE return_status <> 'rejected' AND order_item_id IS NOT NULL),
base AS (
  SELECT c.customer_id, o.order_id, oi.order_item_id, oi.product_id, p.category, o.days_since_order,
         coalesce(p.return_window_days, pol.policy_window, 30) AS w, pol.restocking_fee_pct, pol.is_final_sale,
         coalesce(p.is_returnable, true) AS returnable, f.order_item_id IS NOT NULL AS already, oi.line_total
  FROM s_customers c JOIN s_orders o ON c.customer_id = o.customer_id
  JOIN s_order_items oi ON o.order_id = oi.order_id JOIN s_products p ON oi.product_id = p.product_id
  LEFT JOIN pol ON pol.category = p.category LEFT JOIN filed f ON f.order_item_id = oi.order_item_id
  WHERE o.status IN ('delivered', 'shipped')),
verdict AS (
  SELECT *, CASE WHEN coalesce(is_final_sale, false) THEN 'Item is a final sale and cannot be returned'
                 WHEN NOT returnable THEN 'This product category is non-returnable'
                 WHEN days_since_order > w THEN 'Return window of ' || w || ' days has expired'
                 WHEN already THEN 'A return has already been submitted for this item'
                 ELSE 'Eligible for return' END AS eligibility_reason
  FROM base)
SELECT customer_id, order_id, order_item_id, product_id, category, days_since_order, w AS effective_return_window,
       restocking_fee_pct, is_final_sale, eligibility_reason = 'Eligible for return' AS is_eligible_for_return,
       eligibility_reason,
       CASE WHEN days_since_order IS NOT NULL THEN greatest(0, w - days_since_order) ELSE 0 END AS days_remaining_to_return,
       CAST({ratio(cents("line_total") + " * (100 - coalesce(restocking_fee_pct, 0))", "100", 0)} / 100
            AS DECIMAL(12,2)) AS estimated_refund_amount
FROM verdict"""

POLICY_RETURN_ANALYSIS_SQL = SILVER_CTES + "," + _POLICY + f""",
j AS (
  SELECT r.*, o.order_date, p.category, pol.policy_window, pol.restocking_fee_pct, pol.is_final_sale
  FROM s_returns r JOIN s_orders o ON r.order_id = o.order_id
  JOIN s_order_items oi ON r.order_item_id = oi.order_item_id JOIN s_products p ON r.product_id = p.product_id
  LEFT JOIN pol ON pol.category = p.category)
SELECT category AS product_category, policy_window, restocking_fee_pct, is_final_sale,
       date_trunc('month', requested_at) AS return_month, count(DISTINCT return_id) AS total_returns,
       count(DISTINCT order_id) AS total_orders,
       {pct("count(DISTINCT return_id)", "count(DISTINCT order_id)")} AS return_rate_pct,
       count(*) FILTER (WHERE return_reason = 'DEFECTIVE') AS defective_returns,
       count(*) FILTER (WHERE return_reason = 'WRONG_ITEM') AS wrong_item_returns,
       count(*) FILTER (WHERE return_reason = 'NOT_AS_DESCRIBED') AS not_as_described_returns,
       count(*) FILTER (WHERE return_reason = 'CHANGED_MIND') AS changed_mind_returns,
       count(*) FILTER (WHERE return_reason = 'SIZE_FIT') AS size_fit_returns,
       count(*) FILTER (WHERE return_reason = 'ARRIVED_LATE') AS late_arrival_returns,
       sum(refund_amount) AS total_refund_cost,
       {ratio("sum(date_diff('day', CAST(order_date AS DATE), CAST(requested_at AS DATE)))",
              "count(date_diff('day', CAST(order_date AS DATE), CAST(requested_at AS DATE)))", 1)} AS avg_days_to_request,
       {pct("count(*) FILTER (WHERE return_status = 'rejected')", "count(*)")} AS rejection_rate_pct
FROM j GROUP BY ALL"""

ABUSE_PROFILE_SQL = SILVER_CTES + f""",
rows_ AS (
  SELECT o.customer_id, o.order_id, o.days_since_order, r.return_id, r.refund_amount, r.return_reason,
         r.return_status, r.days_in_process, p.category
  FROM s_orders o LEFT JOIN s_returns r ON o.order_id = r.order_id
  LEFT JOIN (SELECT product_id, category FROM b_products WHERE product_id IS NOT NULL) p
    ON r.product_id = p.product_id),
modes AS (
  SELECT customer_id, category FROM (
    SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) AS rn
    FROM rows_ WHERE category IS NOT NULL GROUP BY customer_id, category) t WHERE rn = 1),
agg AS (
  SELECT customer_id, count(DISTINCT return_id) AS total_returns, count(DISTINCT order_id) AS total_orders,
         sum(refund_amount) AS total_refund_value,
         count(*) FILTER (WHERE return_reason = 'CHANGED_MIND') AS changed_mind_count,
         count(*) FILTER (WHERE days_in_process < 1 AND return_status = 'requested') AS same_day_return_requests,
         count(*) FILTER (WHERE days_since_order <= 2 AND return_id IS NOT NULL) AS returns_within_2_days,
         list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS returned_categories
  FROM rows_ GROUP BY customer_id HAVING count(DISTINCT return_id) >= 3)
SELECT c.customer_id, c.customer_name, c.loyalty_tier, c.signup_date, a.total_returns, a.total_orders,
       {pct("a.total_returns", "a.total_orders")} AS personal_return_rate_pct, a.total_refund_value,
       a.changed_mind_count,
       CASE WHEN a.total_returns * 100 > 50 * a.total_orders THEN 'high_risk'
            WHEN a.total_returns * 100 > 30 * a.total_orders THEN 'medium_risk' ELSE 'low_risk' END AS abuse_risk_level,
       a.same_day_return_requests, a.returns_within_2_days, coalesce(a.returned_categories, []) AS returned_categories,
       m.category AS most_returned_category
FROM agg a JOIN s_customers c ON c.customer_id = a.customer_id LEFT JOIN modes m ON m.customer_id = a.customer_id"""

LABEL_LOOKUP_SQL = SILVER_CTES + """,
labels AS (SELECT reason_code, max(reason_label) AS label FROM b_return_policy
           WHERE product_category = 'ALL' AND reason_code IS NOT NULL GROUP BY reason_code)
SELECT r.return_id, r.return_reason, coalesce(l.label, r.return_reason) AS reason_label
FROM s_returns r LEFT JOIN labels l ON l.reason_code = r.return_reason"""

FORMAT_CHECKS_SQL = SILVER_CTES + r""",
checks AS (
  SELECT 'valid_email_format' AS rule, count(*) AS checked,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), false))
           AS violations
  FROM s_customers
  UNION ALL
  SELECT 'valid_invoice_number', count(*),
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(invoice_number, 'INV-[0-9]{4}-[0-9]+'), false))
  FROM s_invoices)
SELECT rule, checked, violations, checked - violations AS passing FROM checks"""

PAYMENT_TIMING_SQL = SILVER_CTES + """,
fi AS (SELECT invoice_id, min(invoice_date) AS invoice_date FROM s_invoices GROUP BY invoice_id)
SELECT p.payment_id, p.invoice_id, p.payment_status, p.paid_at, fi.invoice_date,
       CAST(date_diff('day', CAST(fi.invoice_date AS DATE), CAST(p.paid_at AS DATE)) AS INTEGER) AS days_to_pay,
       CAST(date_diff('day', CAST(p.paid_at AS DATE), DATE '2026-07-02') AS INTEGER) AS days_since_payment
FROM s_payments p LEFT JOIN fi ON fi.invoice_id = p.invoice_id WHERE p.paid_at IS NOT NULL"""

TRANSIT_DAYS_SQL = SILVER_CTES + """,
os_ AS (SELECT order_id, min(order_date) AS d FROM s_orders GROUP BY order_id),
rs_ AS (SELECT return_id, min(requested_at) AS d FROM s_returns GROUP BY return_id)
SELECT s.tracking_id, s.order_id, s.return_id, s.status,
       CASE WHEN s.return_id IS NULL THEN 'outbound' ELSE 'return' END AS parcel_kind,
       CASE WHEN s.return_id IS NULL THEN os_.d ELSE rs_.d END AS start_at, s.last_update,
       CAST(date_diff('day', CAST(CASE WHEN s.return_id IS NULL THEN os_.d ELSE rs_.d END AS DATE),
                      CAST(s.last_update AS DATE)) AS INTEGER) AS transit_days
FROM s_shipping s LEFT JOIN os_ ON os_.order_id = s.order_id LEFT JOIN rs_ ON rs_.return_id = s.return_id"""


INVOICE_TOTAL_CHECK_SQL = SILVER_CTES + """
SELECT invoice_id, invoice_number, order_id, subtotal, tax, shipping, total, subtotal + tax + shipping AS expected_total,
       total - (subtotal + tax + shipping) AS difference
FROM s_invoices WHERE total IS NOT NULL AND subtotal + tax + shipping IS NOT NULL AND total <> subtotal + tax + shipping"""
