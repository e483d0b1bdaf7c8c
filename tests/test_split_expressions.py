"""The holdout flag and fold number expressions compile with their scan under whole-stage codegen."""

from terrasift.operators import sampling


def test_splits_are_exact_and_avoid_interpreted_lambdas(spark, capsys):
    df = spark.range(500).selectExpr("id AS row_id", "int(id % 5 = 0) AS pt_habitable")
    (fold,) = sampling.stratified_fold_numbers(df, [0])
    splits_df = df.select(
        "pt_habitable",
        sampling.stratified_holdout_flag(df).alias("is_test"),
        fold.alias("fold"),
    )
    splits_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    splits_pdf = splits_df.toPandas()
    assert splits_pdf.groupby("pt_habitable").is_test.sum().tolist() == [80, 20]
    assert (
        splits_pdf.groupby(["pt_habitable", "fold"]).size().tolist()
        == [80] * 5 + [20] * 5
    )
