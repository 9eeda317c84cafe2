"""Where the money of an order is: payment attempts, settlement and the cards used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.conform import conform

_c = F.col


def payment_attempt_funnel(payments: DataFrame) -> DataFrame:
    """Invoices per payment method, outcome and number of failed attempts.

    The method is that of the newest completed attempt, or of the attempt with the greatest
    id when none was completed. Refunds are no attempts, and repeated rows count once."""
    completed, failed = _c("payment_status") == "completed", _c("payment_status") == "failed"
    newest = F.struct(completed.alias("completed"), F.when(completed, _c("paid_at")).alias("paid_at"), "payment_id",
                      "payment_method")
    invoices = (payments.filter(_c("invoice_id").isNotNull() & _c("payment_status").isin("completed", "pending", "failed"))
                .groupBy("invoice_id").agg(F.max(newest).alias("last"),
                                           F.count_distinct(F.when(failed, _c("payment_id"))).alias("failed_attempts")))
    return conform(invoices.groupBy(_c("last.payment_method").alias("payment_method"), _c("last.completed").alias("completed"),
                                    "failed_attempts").agg(F.count("*").alias("invoices")),
                   "payment_method STRING, completed BOOLEAN, failed_attempts BIGINT, invoices BIGINT")


def order_settlement(orders: DataFrame, invoices: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Per invoiced order: invoiced, paid, due back, refunded, and what either side owes.

    Re-sent documents count once, with their greatest amount. The four tables are stacked as
    (order, kind, document, amount) rows and reduced together, so each is shuffled once."""
    def entries(df: DataFrame, kind: str | Column, document: str, amount: str | Column) -> DataFrame:
        return df.select("order_id", (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
                         _c(document).alias("document"), (_c(amount) if isinstance(amount, str) else amount).alias("amount"))

    money = F.lit(None).cast("decimal(12,2)")
    stacked = reduce(DataFrame.unionAll, [
        entries(invoices, "invoiced", "invoice_id", "total"),
        entries(payments.filter(_c("order_id").isNotNull() & _c("payment_status").isin("completed", "refunded")),
                _c("payment_status"), "payment_id", "amount"),
        entries(returns.filter(_c("return_status") == "refund_processed"), "due", "return_id", "refund_amount"),
        entries(orders.filter(_c("status") == "cancelled"), "cancelled", "order_id", money)])
    total = lambda kind: F.coalesce(F.sum(F.when(_c("kind") == kind, _c("amount"))), F.lit(0)).cast("decimal(22,2)")
    out = (stacked.groupBy("order_id", "kind", "document").agg(F.max("amount").alias("amount"))
           .groupBy("order_id").agg(
               F.bool_or(_c("kind") == "invoiced").alias("has_invoice"), F.bool_or(_c("kind") == "cancelled").alias("cancelled"),
               total("invoiced").alias("invoiced"), total("completed").alias("paid"), total("due").alias("refund_due"),
               total("refunded").alias("refunded"))
           .filter("has_invoice")
           .withColumns({"customer_owes": _c("invoiced") - _c("paid"), "shop_owes": _c("refund_due") - _c("refunded")}))
    return conform(out, "order_id STRING, cancelled BOOLEAN, invoiced DECIMAL(22,2), paid DECIMAL(22,2), "
                        "refund_due DECIMAL(22,2), refunded DECIMAL(22,2), customer_owes DECIMAL(22,2), "
                        "shop_owes DECIMAL(22,2)")


def card_digits(number: Column) -> Column:
    """The digits of a readable card number (13 to 19, grouped by spaces or hyphens), else NULL."""
    digits = F.regexp_replace(number, "[ -]", "")
    return F.when(digits.rlike(r"^[0-9]{13,19}\z"), digits)


def masked_card_payments(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Every payment with the last four digits of its card (newest readable authorisation)."""
    used = (cards.select("payment_id", "auth_id", card_digits(_c("card_number")).alias("digits"))
            .filter(_c("digits").isNotNull() & _c("payment_id").isNotNull())
            .groupBy("payment_id").agg(F.max(F.struct("auth_id", "digits")).alias("card"))
            .select("payment_id", F.concat(F.lit("****-****-****-"), F.right("card.digits", F.lit(4))).alias("card_masked")))
    return conform(payments.join(used, "payment_id", "left"),
                   "payment_id STRING, order_id STRING, payment_method STRING, payment_status STRING, "
                   "amount DECIMAL(12,2), card_masked STRING")
