"""Tests for selecting the highest-weight rows within a budget."""

from pyspark.sql import functions as F

from cupel.llm.ranking import select_top_within_budget
from tests.support import collect_sorted_rows


def test_selection_respects_and_mostly_fills_budget_with_tied_weights(spark):
    df = spark.range(2000).selectExpr("id", "if(id < 3, pow(10, 3 - id), 1) AS weight")
    selected = collect_sorted_rows(
        select_top_within_budget(df, F.col("weight"), F.lit(2), 2000), "id"
    )
    assert selected[:3] == [(0,), (1,), (2,)] and 800 < len(selected) <= 1000
    assert select_top_within_budget(df, F.col("weight"), F.lit(2), 1).isEmpty()
