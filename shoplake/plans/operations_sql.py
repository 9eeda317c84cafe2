"""Operations views restated in DuckDB SQL over the feed tables."""

from shoplake.plans.silver_sql import SILVER_CTES
from shoplake.plans.silver_sql import _ts
from shoplake.plans.sql_rounding import pct

CARRIER_DELAY_RATES_SQL = SILVER_CTES + f""",
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tracking_id ORDER BY last_update DESC NULLS LAST,
           status DESC NULLS LAST, is_delayed DESC NULLS LAST, carrier DESC NULLS LAST,
           estimated_delivery DESC NULLS LAST, return_id DESC NULLS LAST, order_id DESC NULLS LAST,
           tracking_number DESC NULLS LAST) AS rn
    FROM s_shipping) t WHERE rn = 1)
SELECT carrier, CASE WHEN return_id IS NULL THEN 'outbound' ELSE 'return' END AS parcel_kind,
       count(*) AS parcels, count(*) FILTER (WHERE is_delayed) AS delayed_parcels,
       {pct("count(*) FILTER (WHERE is_delayed)", "count(*)")} AS delayed_pct,
       count(*) FILTER (WHERE status = 'delivered') AS delivered_parcels
FROM newest GROUP BY ALL"""

_EVENT = [("orders", "order_date"), ("invoices", "invoice_date"), ("payments", "paid_at"),
          ("returns", "requested_at"), ("shipping_tracking", "last_update")]

LATE_LANDING_REPORT_SQL = "WITH " + ",\n".join(
    f"e_{feed} AS (SELECT '{feed}' AS feed, CAST(file_mod_time AS TIMESTAMP) AS landed, {_ts(col)} AS event_at "
    f"FROM shop_{feed})" for feed, col in _EVENT) + ",\nallrows AS (" + " UNION ALL ".join(
    f"SELECT * FROM e_{feed}" for feed, _ in _EVENT) + f""")
SELECT feed, date_trunc('month', landed) AS landing_month, count(*) AS rows, count(event_at) AS timed_rows,
       count(*) FILTER (WHERE epoch(landed) - epoch(event_at) > 86400) AS late_rows,
       {pct("count(*) FILTER (WHERE epoch(landed) - epoch(event_at) > 86400)", "count(event_at)")} AS late_pct,
       CAST(max(floor((epoch(landed) - epoch(event_at)) / 86400)) AS INTEGER) AS max_delay_days
FROM allrows GROUP BY ALL"""
