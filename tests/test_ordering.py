from requestlens.operators.ordering import number_rows


def test_positions_follow_the_order_across_partitions(spark):
    df = spark.range(0, 1000).selectExpr("cast((id * 7919) % 1000 as int) as v").repartition(9)
    rows = number_rows(df, ["v"]).collect()
    assert sorted((r.position, r.v) for r in rows) == [(i + 1, i) for i in range(1000)]
