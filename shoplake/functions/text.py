"""Text rules of the retail domain: labels, status texts, masking, normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Return reason code -> customer-facing reason label.
REASON_LABELS = {
    "DEFECTIVE": "Product arrived defective or damaged",
    "WRONG_ITEM": "Wrong item was shipped",
    "NOT_AS_DESCRIBED": "Product does not match description",
    "CHANGED_MIND": "Customer changed their mind",
    "SIZE_FIT": "Size or fit issue",
    "ARRIVED_LATE": "Item arrived after expected date",
}

# The six reason codes, in the order the analysis tables report them, with the
# counter column each one feeds.
REASON_COUNTERS = [
    ("DEFECTIVE", "defective_returns"),
    ("WRONG_ITEM", "wrong_item_returns"),
    ("NOT_AS_DESCRIBED", "not_as_described_returns"),
    ("CHANGED_MIND", "changed_mind_returns"),
    ("SIZE_FIT", "size_fit_returns"),
    ("ARRIVED_LATE", "late_arrival_returns"),
]

# Allowed statuses per feed (exact text; other case or padding is invalid).
ORDER_STATUSES = ["placed", "shipped", "delivered", "cancelled"]
PAYMENT_STATUSES = ["pending", "completed", "failed", "refunded"]
RETURN_STATUSES = ["requested", "approved", "shipped_back", "received", "refund_processed", "rejected"]

# Return status -> description shown on the return-details table.
RETURN_STATUS_DESCRIPTIONS = {
    "refund_processed": "Refund completed",
    "received": "Item received, refund processing (2-5 business days)",
    "shipped_back": "Return in transit",
    "approved": "Return approved, awaiting shipment",
    "requested": "Return request under review",
    "rejected": "Return request rejected",
}

# Customer-facing refund timeline messages.
TIMELINE_RECEIVED_BY_METHOD = {
    "credit_card": "Refund will appear on your card in 5-10 business days",
    "store_credit": "Store credit will be applied within 24 hours",
    "wallet": "Refund will appear in your account in 2-3 business days",
    "original_payment": "Refund will appear in your account in 2-3 business days",
}
TIMELINE_BY_STATUS = {
    "shipped_back": "Waiting to receive your return - refund will process after inspection",
    "approved": "Please ship the item back using the prepaid label",
    "requested": "Your return request is being reviewed (1-2 business days)",
    "refund_processed": "Refund complete",
}
TIMELINE_OTHERWISE = "Contact support for details"


def lookup(code: Column, table: dict[str, str], default: Column | None = None) -> Column:
    """Exact-match lookup of ``code`` in a small constant table, as one CASE expression."""
    expr = None
    for key, label in table.items():
        expr = F.when(code == key, F.lit(label)) if expr is None else expr.when(code == key, F.lit(label))
    return expr.otherwise(code if default is None else default)


def reason_label(reason: Column) -> Column:
    """Label of a return reason; unknown text is its own label and NULL stays NULL."""
    return lookup(reason, REASON_LABELS)


def return_status_description(status: Column) -> Column:
    """Description of a return status; unknown statuses pass through."""
    return lookup(status, RETURN_STATUS_DESCRIPTIONS)


def refund_timeline_message(status: Column, refund_method: Column) -> Column:
    """What the customer is told about their refund, by status and refund method."""
    received = None
    for method, text in TIMELINE_RECEIVED_BY_METHOD.items():
        cond = (status == "received") & (refund_method == method)
        received = F.when(cond, F.lit(text)) if received is None else received.when(cond, F.lit(text))
    expr = received
    for st, text in TIMELINE_BY_STATUS.items():
        expr = expr.when(status == st, F.lit(text))
    return expr.otherwise(F.lit(TIMELINE_OTHERWISE))


def mask_phone(phone: Column) -> Column:
    """``***-***-`` followed by the last four characters; NULL stays NULL."""
    return F.concat(F.lit("***-***-"), F.right(phone, F.lit(4)))


def normalise_email(email: Column) -> Column:
    """Email without surrounding spaces, lower-cased."""
    return F.lower(F.trim(email))
