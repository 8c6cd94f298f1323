from creditlake.plans.enhanced import comprehensive_risk_score


def test_risk_score_join_sends_no_side_to_all_tasks(spark):
    financials = spark.createDataFrame(
        [("a", "2024-01-01", 3, None), ("b", "2024-01-01", None, 2)],
        "Customer_ID string, processing_date string, Credit_Mix_Score int, Payment_Behaviour_Score int",
    )
    occupation = spark.createDataFrame(
        [("a", "2024-01-01", 1)], "Customer_ID string, processing_date string, occupation_risk_score int"
    )
    scores = comprehensive_risk_score(financials, occupation)
    assert {r.Customer_ID: r.comprehensive_risk_score for r in scores.collect()} == {"a": 4, "b": 2}
    assert "BroadcastHashJoin" not in scores._jdf.queryExecution().executedPlan().toString()
