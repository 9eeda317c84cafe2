"""The nine retail feeds: landing format, declared columns and documentation.

CSV feeds arrive as text and are parsed strictly into their declared types; JSON
feeds carry JSON types, and their columns are listed in the feeds' alphabetical
key order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE_COLUMNS = ["_rescued_data", "source_file", "file_mod_time", "ingested_at"]


@dataclass(frozen=True)
class Feed:
    name: str              # feed name, also the bronze table name without prefix
    fmt: str               # "csv" or "json"
    columns: tuple         # ((column, spark type name), ...)
    comment: str

    @property
    def table(self) -> str:
        """Name of the feed's source table in a tables folder."""
        return f"shop_{self.name}"

    @property
    def schema(self) -> T.StructType:
        """Declared (bronze) types of the feed columns."""
        return T.StructType([T.StructField(c, _TYPES[t](), True) for c, t in self.columns])

    @property
    def text_schema(self) -> T.StructType:
        """Every feed column as text: how a CSV landing file is read before typing."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c, _ in self.columns])

    @property
    def table_schema(self) -> T.StructType:
        """Columns of a feed table of landed lines: the feed's text (CSV) or JSON types,
        then the landing file name and time."""
        base = self.text_schema if self.fmt == "csv" else self.schema
        return T.StructType(base.fields + [T.StructField("source_file", T.StringType()),
                                           T.StructField("file_mod_time", T.TimestampType())])

    @property
    def bronze_schema(self) -> T.StructType:
        """Columns of the feed's bronze table: declared fields, rescued data and lineage."""
        return T.StructType(self.schema.fields + [
            T.StructField("_rescued_data", T.StringType()), T.StructField("source_file", T.StringType()),
            T.StructField("file_mod_time", T.TimestampType()), T.StructField("ingested_at", T.TimestampType())])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


_TYPES = {
    "string": T.StringType, "double": T.DoubleType, "long": T.LongType,
    "int": T.IntegerType, "boolean": T.BooleanType, "date": T.DateType,
}

S, D, L, I, B, DT = "string", "double", "long", "int", "boolean", "date"

CUSTOMERS = Feed("customers", "csv", (
    ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S),
    ("shipping_address", S), ("billing_address", S), ("signup_date", DT),
    ("loyalty_tier", S), ("region", S)),
    "Raw customer profiles; a profile is re-sent when it changes")
PRODUCTS = Feed("products", "csv", (
    ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
    ("brand", S), ("price", D), ("sku", S), ("return_window_days", I), ("is_returnable", B)),
    "Raw product catalog with return windows")
RETURN_POLICY = Feed("return_policy", "csv", (
    ("product_category", S), ("return_window_days", I), ("restocking_fee_pct", I),
    ("conditions_text", S), ("is_final_sale", B), ("reason_code", S), ("reason_label", S)),
    "Raw return policy per category; category ALL holds the defaults")
ORDERS = Feed("orders", "json", (
    ("channel", S), ("customer_id", S), ("order_date", S), ("order_id", S),
    ("shipping_cost", D), ("status", S), ("tax_amount", D), ("total_amount", D)),
    "Raw order headers")
ORDER_ITEMS = Feed("order_items", "json", (
    ("discount_amount", D), ("item_status", S), ("order_id", S), ("order_item_id", S),
    ("product_id", S), ("quantity", L), ("unit_price", D)),
    "Raw order lines")
INVOICES = Feed("invoices", "json", (
    ("customer_id", S), ("due_date", S), ("invoice_date", S), ("invoice_id", S),
    ("invoice_number", S), ("order_id", S), ("pdf_url", S), ("shipping", D),
    ("subtotal", D), ("tax", D), ("total", D)),
    "Raw invoices, about one per order")
PAYMENTS = Feed("payments", "json", (
    ("amount", D), ("invoice_id", S), ("order_id", S), ("paid_at", S),
    ("payment_id", S), ("payment_method", S), ("payment_status", S), ("transaction_ref", S)),
    "Raw payment attempts; several per invoice")
RETURNS = Feed("returns", "json", (
    ("completed_at", S), ("customer_id", S), ("order_id", S), ("order_item_id", S),
    ("product_id", S), ("refund_amount", D), ("refund_method", S), ("requested_at", S),
    ("return_id", S), ("return_reason", S), ("return_status", S)),
    "Raw return requests and their snapshots")
SHIPPING_TRACKING = Feed("shipping_tracking", "json", (
    ("carrier", S), ("estimated_delivery", S), ("last_update", S), ("order_id", S),
    ("return_id", S), ("status", S), ("tracking_id", S), ("tracking_number", S)),
    "Raw parcel tracking events, outbound and return")

FEEDS: dict[str, Feed] = {f.name: f for f in (
    CUSTOMERS, PRODUCTS, RETURN_POLICY, ORDERS, ORDER_ITEMS, INVOICES, PAYMENTS, RETURNS,
    SHIPPING_TRACKING)}

# Feeds of neighbouring systems; reports read them as landed, and no refresh loads them.
RETURN_STATUS_CHANGES = Feed("return_status_changes", "json", (
    ("change_id", L), ("changed_at", S), ("return_id", S), ("status", S)),
    "Raw status history of returns, one row per change")
PAYMENT_CARDS = Feed("payment_cards", "json", (
    ("auth_id", L), ("card_expiry", S), ("card_number", S), ("payment_id", S)),
    "Raw card authorisations with full card numbers")
DISPATCHES = Feed("dispatches", "json", (
    ("dispatch_id", L), ("dispatched_at", S), ("origin_depot", S), ("tracking_id", S)),
    "Raw hand-overs of parcels to their carriers")

GUEST_CONTACTS = Feed("guest_contacts", "json", (
    ("contact_id", L), ("contact_name", S), ("postal_address", S), ("typed_at", S)),
    "Raw names and addresses that guests typed when they ordered")

SIDE_FEEDS: dict[str, Feed] = {f.name: f for f in (RETURN_STATUS_CHANGES, PAYMENT_CARDS, DISPATCHES, GUEST_CONTACTS)}

LINEAGE_COMMENTS = {
    "_rescued_data": "Feed values that did not fit the declared type, as JSON (column -> original text)",
    "source_file": "Landing file the row was read from",
    "file_mod_time": "Modification time of the landing file",
    "ingested_at": "When the row was ingested",
}
