"""Analyst lookups restated in DuckDB SQL (category Apparel, or Garden for the policy)."""

from shoplake.plans.extended_sql import ABUSE_PROFILE_SQL
from shoplake.plans.silver_sql import SILVER_CTES


GET_ABUSE_SIGNALS_SQL = f"""
SELECT customer_id, customer_name, total_returns, total_orders, personal_return_rate_pct, abuse_risk_level,
       most_returned_category,
       row_number() OVER (ORDER BY personal_return_rate_pct DESC, customer_id) AS rank_no
FROM ({ABUSE_PROFILE_SQL}) ap WHERE most_returned_category = 'Apparel'
ORDER BY rank_no LIMIT 20"""

GET_CURRENT_POLICY_SQL = SILVER_CTES + """
SELECT product_category, return_window_days, restocking_fee_pct, conditions_text, is_final_sale, reason_code,
       reason_label
FROM b_return_policy WHERE product_category = 'Garden'"""
