"""SQL over the feed tables that restates the invoice alerts."""

from shoplake.plans.silver_sql import SILVER_CTES

UNPAID_INVOICE_ALERTS_SQL = SILVER_CTES + """,
due AS (
  SELECT invoice_id, max(customer_id) AS customer_id, max(due_date) AS due_date, max(total) AS amount_due
  FROM s_invoices GROUP BY invoice_id)
SELECT invoice_id, customer_id, due_date, amount_due FROM due
WHERE due_date < DATE '2026-07-02'
  AND NOT EXISTS (SELECT 1 FROM s_payments p WHERE p.invoice_id = due.invoice_id AND p.payment_status = 'completed'
                  AND (p.paid_at IS NULL OR CAST(p.paid_at AS DATE) <= due.due_date))
  AND NOT EXISTS (SELECT 1 FROM s_invoices i JOIN s_orders o USING (order_id)
                  WHERE i.invoice_id = due.invoice_id AND o.status = 'cancelled')
"""
