"""Materialising tables with comments, and repeatable refreshes."""

import glob

import pyarrow.parquet as pq
import pytest

from shoplake.plans.lake import ShopLake


def test_views_answer_sql(spark, small_dir):
    lake = ShopLake(spark, small_dir)
    names = lake.register_views("t_")
    assert "t_gold_return_eligibility" in names and len(names) == 15
    n = spark.sql("SELECT count(*) AS n FROM t_gold_return_eligibility WHERE is_eligible_for_return").first().n
    assert n == lake.gold("return_eligibility").filter("is_eligible_for_return").count()
