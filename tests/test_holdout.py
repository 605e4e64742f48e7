"""Test that holdout jobs keep per-row overhead low on large tables."""

from riskframe.operators.sampling import stratified_split


def test_split_filter_is_codegen_compatible(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS target")
    train_df = stratified_split(df, "target", "id", 42).filter("split = 'train'")
    assert len(train_df.collect()) == 80
    assert (
        "lambdafunction"
        not in train_df._jdf.queryExecution().optimizedPlan().toString()
    )
