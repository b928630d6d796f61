"""Profiles on rows worked out by hand."""

from cohortlens.operators import profiles


def test_orders_without_a_total_have_their_own_bin(spark):
    totals = ["0.00", "49.99", "50.00", "999.99", "1000.00", "5000.00", None, None]
    values = spark.createDataFrame([(t,) for t in totals], "total string").selectExpr("cast(total as decimal(18,2)) order_total")
    got = {r[0]: (r[1], r[2]) for r in profiles.order_value_histogram(values).collect()}
    assert got == {0: (2, 25.0), 50: (1, 12.5), 950: (1, 12.5), 1000: (2, 25.0), None: (2, 25.0)}
