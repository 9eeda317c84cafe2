"""Analyst tools: SQL table functions, the proposal history and the category report."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans import analyst as A
from shoplake.plans import policy as P
from shoplake.plans.insights import category_report
from shoplake.plans.lake import ShopLake
from tests.compare import same_rows, spark_rows


def test_sql_table_functions_match_dataframe_lookups(spark, small_dir):
    lake = ShopLake(spark, small_dir)
    ra = lake.gold("return_analysis")
    profile = jobs.abuse_profile_job(spark, small_dir)
    policy = jobs._policy(lake)
    ra.createOrReplaceTempView("t_return_analysis")
    profile.createOrReplaceTempView("t_abuse_profile")
    policy.createOrReplaceTempView("t_policy")
    A.register_table_functions(spark, "t_return_analysis", "t_abuse_profile", "t_policy")
    assert same_rows(spark_rows(spark.sql("SELECT * FROM get_return_analysis('Apparel')")),
                     spark_rows(A.get_return_analysis(ra, "Apparel")))
    assert same_rows(spark_rows(spark.sql("SELECT * FROM get_current_policy('Garden')")),
                     spark_rows(A.get_current_policy(policy, "Garden")))
    sql_top = spark.sql("SELECT customer_id FROM get_abuse_signals('Apparel')").collect()
    df_top = A.get_abuse_signals(profile, "Apparel").orderBy("rank_no").collect()
    assert [r.customer_id for r in sql_top] == [r.customer_id for r in df_top]


def test_proposal_history_is_append_only_with_reviews(spark, small_dir, scratch):
    lake = ShopLake(spark, small_dir)
    policy = jobs._policy(lake)
    drafts = spark.createDataFrame(
        [("Apparel", 14, "Returns above overall", '{"rate": 1}', 2.5, 100.0, "few customers", "analyst")],
        "product_category string, proposed_return_window_days int, rationale string, supporting_data string, "
        "estimated_return_reduction_pct double, estimated_cost_savings double, estimated_customer_impact string, "
        "proposed_by string")
    path = f"{scratch}/history"
    history = A.log_policy_proposals(drafts, policy, path, dt.datetime(2026, 7, 2))
    rows = history.collect()
    assert len(rows) == 1 and len(history.columns) == 19
    first = rows[0]
    assert first.status == "proposed" and first.current_return_window_days == 30
    assert len(first.policy_id) == 64
    decisions = spark.createDataFrame([(first.policy_id, "approved", "reviewer", dt.datetime(2026, 7, 3))],
                                      "policy_id string, status string, reviewed_by string, reviewed_at timestamp")
    A.review_proposals(history, decisions, path)
    again = spark.read.parquet(path)
    assert again.count() == 2
    current = A.current_proposals(again).collect()
    assert len(current) == 1 and current[0].status == "approved" and current[0].reviewed_by == "reviewer"
    # Started again, both steps find their rows in the history.
    history = A.log_policy_proposals(drafts, policy, path, dt.datetime(2026, 7, 2))
    A.review_proposals(history, decisions, path)
    assert history.count() == 2
    in_force = lambda day: {r.product_category: r.return_window_days for r in A.policy_in_force(policy, history, dt.datetime(2026, 7, day)).collect()}
    assert (in_force(3)["Apparel"], in_force(4)["Apparel"]) == (30, 14)
    assert {c: d for c, d in in_force(3).items() if c != "Apparel"} == {c: d for c, d in in_force(4).items() if c != "Apparel"}


def test_window_proposals_follow_the_candidates(spark, small_dir):
    lake = ShopLake(spark, small_dir)
    cands = P.window_tightening_candidates(lake.silver("orders"), lake.silver("order_items"),
                                           lake.silver("products"), lake.silver("returns"), 14)
    drafts = A.window_proposals(cands, 14, "analyst")
    above = {r.category for r in cands.filter("above_overall").collect()}
    assert {r.product_category for r in drafts.collect()} == above
    for r in drafts.collect():
        assert set(json.loads(r.supporting_data)) >= {"returns", "excluded_returns", "true_rate_pct"}


def test_category_report_agrees_with_its_sections(spark, small_dir):
    lake = ShopLake(spark, small_dir)
    report = category_report(lake.silver("orders"), lake.silver("order_items"), lake.silver("products"),
                             lake.silver("returns"), lake.gold("customer_returns"), lake.gold("abuse_signals"),
                             jobs._policy(lake), lake.as_of)
    rows = {r.category: r for r in report.collect()}
    assert len(rows) == report.count()
    vs = {r.category: r for r in jobs.category_vs_overall_job(spark, small_dir).collect()}
    for cat, r in vs.items():
        assert rows[cat].true_rate_pct == r.true_rate_pct
    qoq = {r.product_category: r for r in jobs.refund_cost_qoq_job(spark, small_dir).collect()}
    for cat, r in qoq.items():
        assert rows[cat].this_quarter == r.this_quarter
        assert json.loads(rows[cat].report_json)["this_quarter"] is not None
