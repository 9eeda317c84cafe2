"""What the return-policy analyst calls: parameterised lookups and the proposal log.

The three lookups are plain DataFrame functions and can also be registered as SQL
table functions over tables in the session catalog. Policy proposals are kept in
an append-only history: a review is a later row for the same ``policy_id``, and the
current state of a proposal is its newest row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import add_months, ts_literal
from shoplake.operators.conform import conform, schema_of
from shoplake.operators.latest import latest_per_key
from shoplake.plans.extended import category_policy

_c = F.col

POLICY_COLUMNS = ("product_category STRING, return_window_days INT, restocking_fee_pct INT, conditions_text STRING, "
                  "is_final_sale BOOLEAN, reason_code STRING, reason_label STRING")


def get_return_analysis(return_analysis: DataFrame, category: str) -> DataFrame:
    """One category's return-analysis rows (exact text), newest month first."""
    rows = return_analysis.filter(_c("product_category") == category).orderBy(_c("return_month").desc_nulls_last())
    return rows.select("product_category", "brand", "current_return_window", "total_returns",
                       "total_orders_in_category", "return_rate_pct", "total_refund_cost", "rejection_rate_pct",
                       "return_month")


def get_abuse_signals(abuse_profile: DataFrame, category: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest return rate whose most returned category is
    ``category`` (ties by customer id), ranked 1..k."""
    order = [_c("personal_return_rate_pct").desc_nulls_last(), _c("customer_id").asc()]
    top = abuse_profile.filter(_c("most_returned_category") == category).orderBy(*order).limit(k)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    return conform(ranked, "customer_id STRING, customer_name STRING, total_returns BIGINT, total_orders BIGINT, "
                           "personal_return_rate_pct DOUBLE, abuse_risk_level STRING, most_returned_category STRING, "
                           "rank_no INT")


def get_current_policy(policy: DataFrame, category: str) -> DataFrame:
    """The return-policy rows of one category (exact text), repeats kept."""
    return conform(policy.filter(_c("product_category") == category), POLICY_COLUMNS)


def register_table_functions(spark: SparkSession, return_analysis_table: str, abuse_profile_table: str,
                             policy_table: str) -> None:
    """Register the three lookups as SQL table functions over catalog tables, e.g.
    ``SELECT * FROM get_return_analysis('Apparel')``. Parameter names are prefixed so
    they cannot be shadowed by columns of the same name."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_return_analysis(p_category STRING)
        RETURNS TABLE RETURN SELECT product_category, brand, current_return_window, total_returns,
        total_orders_in_category, return_rate_pct, total_refund_cost, rejection_rate_pct, return_month
        FROM {return_analysis_table} WHERE product_category = p_category ORDER BY return_month DESC""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_abuse_signals(p_category STRING)
        RETURNS TABLE RETURN SELECT customer_id, customer_name, total_returns, total_orders,
        personal_return_rate_pct, abuse_risk_level, most_returned_category
        FROM {abuse_profile_table} WHERE most_returned_category = p_category
        ORDER BY personal_return_rate_pct DESC, customer_id LIMIT 20""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_current_policy(p_category STRING)
        RETURNS TABLE RETURN SELECT product_category, return_window_days, restocking_fee_pct, conditions_text,
        is_final_sale, reason_code, reason_label FROM {policy_table} WHERE product_category = p_category""")


PROPOSAL_HISTORY_COLUMNS = (
    "policy_id STRING, product_category STRING, proposed_at TIMESTAMP, proposed_by STRING, "
    "current_return_window_days INT, current_restocking_fee_pct DECIMAL(5,2), current_is_final_sale BOOLEAN, "
    "proposed_return_window_days INT, proposed_restocking_fee_pct DECIMAL(5,2), proposed_is_final_sale BOOLEAN, "
    "rationale STRING, supporting_data STRING, estimated_return_reduction_pct DECIMAL(5,2), "
    "estimated_cost_savings DECIMAL(12,2), estimated_customer_impact STRING, status STRING, reviewed_by STRING, "
    "reviewed_at TIMESTAMP, policy_document_url STRING")
PROPOSAL_STATUSES = ["proposed", "approved", "rejected", "implemented"]


def window_proposals(candidates: DataFrame, proposed_window: int, proposed_by: str) -> DataFrame:
    """Draft proposals from window-tightening candidates: every category whose true
    return rate is above the overall rate gets a proposal to shorten its window, with
    the candidate figures as evidence. Columns: product_category,
    proposed_return_window_days, rationale, supporting_data, estimated_return_reduction_pct,
    estimated_cost_savings, estimated_customer_impact, proposed_by."""
    above = candidates.filter(_c("above_overall"))
    share = F.round(_c("excluded_returns").cast("decimal(20,0)") * 100
                    / F.nullif(_c("returns"), F.lit(0)).cast("decimal(20,0)"), 2)
    return above.select(
        _c("category").alias("product_category"), F.lit(proposed_window).alias("proposed_return_window_days"),
        F.concat(F.lit("True return rate "), _c("true_rate_pct").cast("string"), F.lit("% is above the overall "),
                 _c("overall_rate_pct").cast("string"), F.lit("%")).alias("rationale"),
        F.to_json(F.struct("returns", "excluded_returns", "excluded_refund", "true_rate_pct",
                           "overall_rate_pct")).alias("supporting_data"),
        share.alias("estimated_return_reduction_pct"), _c("excluded_refund").alias("estimated_cost_savings"),
        F.concat(_c("excluded_returns").cast("string"), F.lit(" past returns fall outside the new window"))
        .alias("estimated_customer_impact"),
        F.lit(proposed_by).alias("proposed_by"))


def proposal_effects(proposals: DataFrame, returns: DataFrame, orders: DataFrame, products: DataFrame,
                     proposed_at: dt.datetime, months: int = 6) -> DataFrame:
    """``proposals`` with ``estimated_return_reduction_pct`` and ``estimated_cost_savings``.

    Evidence is each category's returns requested in the ``months`` before ``proposed_at``. Those
    requested after the proposed window would not have happened; the proposed restocking fee
    would have reduced the refunds of the others whose reason was a changed mind. Columns read:
    product_category, proposed_return_window_days, proposed_restocking_fee_pct."""
    ordered = orders.groupBy("order_id").agg(F.min("order_date").alias("ordered"))
    start, end = (F.lit(ts_literal(t)).cast("timestamp") for t in (add_months(proposed_at, -months), proposed_at))
    evidence = (returns.join(ordered, "order_id", "left").groupBy("return_id").agg(
        F.min("requested_at").alias("requested"), F.min("ordered").alias("ordered"),
        F.coalesce(F.max("refund_amount"), F.lit(0)).alias("refund"),
        F.coalesce(F.bool_or(_c("return_reason") == "CHANGED_MIND"), F.lit(False)).alias("changed_mind"))
        .filter((_c("requested") >= start) & (_c("requested") < end)))
    categories = (returns.select("return_id", "product_id")
                  .join(products.select("product_id", _c("category").alias("product_category")), "product_id")
                  .select("return_id", "product_category").distinct())
    # Returns are reduced to a row per category and number of days before they meet the proposals.
    days = (evidence.join(categories, "return_id")
            .groupBy("product_category", F.datediff(F.to_date("requested"), F.to_date("ordered")).alias("days"))
            .agg(F.count("*").alias("returns"), F.sum("refund").alias("refunds"),
                 F.sum(F.when(_c("changed_mind"), _c("refund")).otherwise(0)).alias("feeable")))
    late = F.coalesce(_c("days") > _c("proposed_return_window_days"), F.lit(False))
    fee = _c("feeable") * _c("proposed_restocking_fee_pct").cast("decimal(5,2)") / 100
    effects = (proposals.select("product_category", "proposed_return_window_days", "proposed_restocking_fee_pct")
               .join(days, "product_category").groupBy("product_category").agg(
        F.round(F.sum(F.when(late, _c("returns")).otherwise(0)).cast("decimal(18,0)") * 100
                / F.sum("returns").cast("decimal(18,0)"), 2).alias("estimated_return_reduction_pct"),
        F.round(F.sum(F.when(late, _c("refunds")).otherwise(fee)), 2).alias("estimated_cost_savings")))
    return (proposals.join(effects, "product_category", "left")
            .withColumn("estimated_cost_savings", F.coalesce("estimated_cost_savings", F.lit(0))))


def proposal_rows(proposals: DataFrame, policy: DataFrame, proposed_at: dt.datetime) -> DataFrame:
    """Complete proposal rows: current policy of the category, a repeatable id (hash of
    category, time and proposed terms), status ``proposed``. Proposed fee and final
    sale default to the current ones."""
    current = category_policy(policy)
    j = proposals.join(current, proposals["product_category"] == current["category"], "left")
    cols = set(proposals.columns)
    fee = _c("proposed_restocking_fee_pct") if "proposed_restocking_fee_pct" in cols else _c("restocking_fee_pct")
    final = _c("proposed_is_final_sale") if "proposed_is_final_sale" in cols else _c("is_final_sale")
    ts = F.lit(proposed_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    policy_id = F.sha2(F.concat_ws("|", _c("product_category"), ts.cast("string"),
                                   _c("proposed_return_window_days").cast("string"), fee.cast("string"),
                                   final.cast("string")), 256)
    out = j.select(
        policy_id.alias("policy_id"), "product_category", ts.alias("proposed_at"), "proposed_by",
        _c("policy_window").alias("current_return_window_days"),
        _c("restocking_fee_pct").alias("current_restocking_fee_pct"),
        _c("is_final_sale").alias("current_is_final_sale"), "proposed_return_window_days",
        fee.alias("proposed_restocking_fee_pct"), final.alias("proposed_is_final_sale"), "rationale",
        "supporting_data", "estimated_return_reduction_pct", "estimated_cost_savings", "estimated_customer_impact",
        F.lit("proposed").alias("status"), F.lit(None).cast("string").alias("reviewed_by"),
        F.lit(None).cast("timestamp").alias("reviewed_at"), F.lit(None).cast("string").alias("policy_document_url"))
    return conform(out, PROPOSAL_HISTORY_COLUMNS)


def proposal_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The proposals and reviews recorded so far; empty before the first run."""
    schema = schema_of(PROPOSAL_HISTORY_COLUMNS)
    try:
        return spark.read.schema(schema).parquet(history_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _record(rows: DataFrame, history_path: str) -> None:
    """Append the rows that the history does not hold yet, so that a run started again after
    a failure adds only what is missing. A proposal passes each status once."""
    known = proposal_history(rows.sparkSession, history_path).select("policy_id", "status")
    rows.join(known, ["policy_id", "status"], "left_anti").select(rows.columns).write.mode("append").parquet(history_path)


def log_policy_proposals(proposals: DataFrame, policy: DataFrame, history_path: str,
                         proposed_at: dt.datetime) -> DataFrame:
    """Add proposals to the history at ``history_path`` and return the history. A proposal that
    the history holds already, with equal category, time and terms, is not added again."""
    rows = proposal_rows(proposals, policy, proposed_at)
    _record(rows, history_path)
    return proposal_history(rows.sparkSession, history_path)


def review_proposals(history: DataFrame, decisions: DataFrame, history_path: str) -> DataFrame:
    """Append review rows: ``decisions`` has ``policy_id, status, reviewed_by, reviewed_at``
    (and optionally ``policy_document_url``); each becomes a copy of the proposal's
    newest row with those fields replaced. A repeated decision is not recorded again."""
    current = current_proposals(history)
    keep = [c for c in current.columns if c not in decisions.columns or c == "policy_id"]
    rows = conform(current.select(*keep).join(decisions, "policy_id"), PROPOSAL_HISTORY_COLUMNS)
    _record(rows, history_path)
    return rows


def policy_in_force(policy: DataFrame, history: DataFrame, at: dt.datetime) -> DataFrame:
    """Each category's return terms at a time, in the columns of the policy feed: those of its
    latest proposal approved before then, or else those of the feed."""
    terms = ["return_window_days", "restocking_fee_pct", "is_final_sale"]
    approved = history.filter((_c("status") == "approved") & (_c("reviewed_at") < F.lit(ts_literal(at)).cast("timestamp")))
    latest = latest_per_key(approved, ["product_category"], ["reviewed_at", "proposed_at", "policy_id"],
                            payload=[f"proposed_{t}" for t in terms])
    feed = category_policy(policy).select(_c("category").alias("product_category"), _c("policy_window").alias(terms[0]), *terms[1:],
                                           "conditions_text")
    replaced = _c("_approved").isNotNull()
    merged = feed.join(latest.withColumn("_approved", F.lit(True)), "product_category", "left").withColumns(
        {t: F.when(replaced, _c(f"proposed_{t}")).otherwise(_c(t)) for t in terms} | {c: F.lit(None) for c in ("reason_code", "reason_label")})
    return conform(merged, POLICY_COLUMNS)


def current_proposals(history: DataFrame) -> DataFrame:
    """The newest row of every proposal (reviews after the proposal itself)."""
    stamp = F.coalesce(_c("reviewed_at"), _c("proposed_at"))
    rank = F.array_position(F.array(*[F.lit(s) for s in PROPOSAL_STATUSES]), _c("status"))
    payload = [c for c in history.columns if c != "policy_id"]
    return latest_per_key(history, ["policy_id"], [stamp, rank], payload=payload)
