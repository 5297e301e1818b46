"""Physical-plan checks: pushdown, pruning, shuffles and bounded top-k."""

import pytest

from tagpulse.plans import cleaning, common, sentiment, trends


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_narrow_pruned_and_splits_once(spark, sf001):
    plan = plan_of(cleaning.clean_tweets(spark, sf001))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert plan.count("split(") == 1


def test_top_n_is_take_ordered(spark, sf001):
    plan = plan_of(trends.top_n_hashtags(spark, sf001, 20))
    assert "TakeOrderedAndProject" in plan


def test_counting_aggregates_partially_before_shuffle(spark, sf001):
    plan = trends.trending_topics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_scoring_uses_hash_sets_and_no_join(spark, sf001):
    df = sentiment.hashtag_sentiment(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in optimized.upper()
    assert "Join" not in optimized
    assert "PythonUDF" not in plan_of(df)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_top_n_is_prefix(spark, sf001, n):
    a = [tuple(r) for r in trends.top_n_hashtags(spark, sf001, n).collect()]
    b = [tuple(r) for r in trends.top_n_hashtags(spark, sf001, n + 1).collect()]
    assert a == b[:n]
