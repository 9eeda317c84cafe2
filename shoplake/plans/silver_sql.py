"""Silver layer restated in DuckDB SQL over the feed tables, as an independent check.

``SILVER_CTES`` is a ``WITH`` prefix defining ``s_customers``, ``s_products``,
``s_orders``, ``s_order_items``, ``s_invoices``, ``s_payments``, ``s_returns`` and
``s_shipping`` over views named after the feed tables (``shop_orders``, ...). The run
date is 2026-07-02, the day after the newest landed file of the bundled test tables.
Doubles become money through their shortest decimal text, which is how Spark rounds
them half up.
"""

AS_OF_DATE = "DATE '2026-07-02'"
AS_OF_TS = "TIMESTAMP '2026-07-02 00:00:00'"


def _money(expr: str, precision: int = 12) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL({precision},2))"


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?') "
            f"THEN TRY_CAST(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8) AS TIMESTAMP) END")


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS INTEGER) END"


def _bool(col: str) -> str:
    return f"CASE lower({col}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _dbl(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({col} AS DOUBLE) END")


BRONZE_CTES = f"""
b_customers AS (
  SELECT nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name,
         nullif(email, '') AS email, nullif(phone, '') AS phone,
         nullif(shipping_address, '') AS shipping_address, nullif(billing_address, '') AS billing_address,
         {_date("nullif(signup_date, '')")} AS signup_date, nullif(loyalty_tier, '') AS loyalty_tier,
         nullif(region, '') AS region, source_file, file_mod_time
  FROM shop_customers),
b_products AS (
  SELECT nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
         nullif(category, '') AS category, nullif(subcategory, '') AS subcategory, nullif(brand, '') AS brand,
         {_dbl("nullif(price, '')")} AS price, nullif(sku, '') AS sku,
         {_int("nullif(return_window_days, '')")} AS return_window_days,
         {_bool("nullif(is_returnable, '')")} AS is_returnable, source_file, file_mod_time
  FROM shop_products),
b_return_policy AS (
  SELECT nullif(product_category, '') AS product_category,
         {_int("nullif(return_window_days, '')")} AS return_window_days,
         {_int("nullif(restocking_fee_pct, '')")} AS restocking_fee_pct,
         nullif(conditions_text, '') AS conditions_text, {_bool("nullif(is_final_sale, '')")} AS is_final_sale,
         nullif(reason_code, '') AS reason_code, nullif(reason_label, '') AS reason_label,
         source_file, file_mod_time
  FROM shop_return_policy)"""

SILVER_CTES = f"""WITH {BRONZE_CTES},
s_customers AS (
  SELECT customer_id, customer_name, lower(trim(email)) AS email, '***-***-' || right(phone, 4) AS phone_masked,
         shipping_address, billing_address, signup_date, loyalty_tier, region
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_mod_time DESC, source_file DESC,
               customer_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
               shipping_address DESC NULLS LAST, billing_address DESC NULLS LAST, signup_date DESC NULLS LAST,
               loyalty_tier DESC NULLS LAST, region DESC NULLS LAST) AS rn
        FROM b_customers WHERE customer_id IS NOT NULL) t
  WHERE rn = 1 AND lower(trim(email)) IS NOT NULL),
s_products AS (
  SELECT product_id, product_name, category, subcategory, brand, {_money("price", 10)} AS price, sku,
         return_window_days, is_returnable
  FROM b_products WHERE product_id IS NOT NULL),
s_orders AS (
  SELECT order_id, customer_id, {_ts("order_date")} AS order_date, status,
         {_money("total_amount", 12)} AS total_amount, {_money("shipping_cost", 10)} AS shipping_cost,
         {_money("tax_amount", 10)} AS tax_amount, channel,
         CAST(date_diff('day', CAST({_ts("order_date")} AS DATE), {AS_OF_DATE}) AS INTEGER) AS days_since_order
  FROM shop_orders
  WHERE order_id IS NOT NULL AND status IN ('placed', 'shipped', 'delivered', 'cancelled')),
s_order_items AS (
  SELECT order_item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
         {_money("unit_price", 10)} AS unit_price, {_money("discount_amount", 10)} AS discount_amount,
         {_money("quantity * unit_price - coalesce(discount_amount, 0)", 12)} AS line_total, item_status
  FROM shop_order_items WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL),
s_invoices AS (
  SELECT invoice_id, order_id, customer_id, invoice_number, {_ts("invoice_date")} AS invoice_date,
         {_money("subtotal", 12)} AS subtotal, {_money("tax", 10)} AS tax, {_money("shipping", 10)} AS shipping,
         {_money("total", 12)} AS total, {_date("due_date")} AS due_date, pdf_url,
         coalesce({_date("due_date")} < {AS_OF_DATE}, false) AS is_overdue
  FROM shop_invoices WHERE invoice_id IS NOT NULL AND order_id IS NOT NULL),
s_payments AS (
  SELECT payment_id, invoice_id, order_id, payment_method, payment_status, transaction_ref,
         {_money("amount", 12)} AS amount, {_ts("paid_at")} AS paid_at
  FROM shop_payments
  WHERE payment_id IS NOT NULL AND payment_status IN ('pending', 'completed', 'failed', 'refunded')),
s_returns AS (
  SELECT return_id, order_id, customer_id, order_item_id, product_id, return_reason,
         CASE return_reason
           WHEN 'DEFECTIVE' THEN 'Product arrived defective or damaged'
           WHEN 'WRONG_ITEM' THEN 'Wrong item was shipped'
           WHEN 'NOT_AS_DESCRIBED' THEN 'Product does not match description'
           WHEN 'CHANGED_MIND' THEN 'Customer changed their mind'
           WHEN 'SIZE_FIT' THEN 'Size or fit issue'
           WHEN 'ARRIVED_LATE' THEN 'Item arrived after expected date'
           ELSE return_reason END AS reason_label,
         return_status, {_money("refund_amount", 12)} AS refund_amount, refund_method,
         {_ts("requested_at")} AS requested_at, {_ts("completed_at")} AS completed_at,
         round(date_sub('hour', {_ts("requested_at")},
                        CASE WHEN completed_at IS NOT NULL THEN {_ts("completed_at")} ELSE {AS_OF_TS} END) / 24.0, 1)
           AS days_in_process
  FROM shop_returns
  WHERE return_id IS NOT NULL AND order_id IS NOT NULL
    AND return_status IN ('requested', 'approved', 'shipped_back', 'received', 'refund_processed', 'rejected')),
s_shipping AS (
  SELECT tracking_id, order_id, return_id, carrier, tracking_number, status,
         {_date("estimated_delivery")} AS estimated_delivery, {_ts("last_update")} AS last_update,
         coalesce({_date("estimated_delivery")} < {AS_OF_DATE} AND status <> 'delivered', false) AS is_delayed
  FROM shop_shipping_tracking WHERE tracking_id IS NOT NULL)"""


SILVER_CUSTOMERS_SQL = SILVER_CTES + "\nSELECT * FROM s_customers"
SILVER_PRODUCTS_SQL = SILVER_CTES + "\nSELECT * FROM s_products"
SILVER_ORDERS_SQL = SILVER_CTES + "\nSELECT * FROM s_orders"
SILVER_ORDER_ITEMS_SQL = SILVER_CTES + "\nSELECT * FROM s_order_items"
SILVER_INVOICES_SQL = SILVER_CTES + "\nSELECT * FROM s_invoices"
SILVER_PAYMENTS_SQL = SILVER_CTES + "\nSELECT * FROM s_payments"
SILVER_RETURNS_SQL = SILVER_CTES + "\nSELECT * FROM s_returns"
SILVER_SHIPPING_SQL = SILVER_CTES + "\nSELECT * FROM s_shipping"
