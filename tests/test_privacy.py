"""Tables that leave the house, on made-up rows with nulls, repeats and missing parents."""

from cohortlens.operators import privacy
from cohortlens.schemas import SCHEMAS
from cohortlens.sources.tables import read_tables


def order_tables(table):
    return {
        "buyers": table("buyers", "customer_id customer_state", [("bo", "SP"), ("Bo", None), ("ann", "RJ")]),
        "purchases": table("purchases", "order_id customer_id", [("x", "bo"), ("x", "bo"), ("y", "ann"), ("z", None), ("w", "lost")]),
        "purchase_lines": table("purchase_lines", "order_item_id order_id", [(1, "x"), (1, "x"), (2, "y"), (3, "no order")]),
        "payments": table("payments", "order_id payment_sequential", [("x", 1), ("x", 2), ("z", 1)]),
        "reviews": table("reviews", "review_id order_id", [("r1", "x"), ("r2", "w")]),
        "line_offers": table("line_offers", "order_item_id product_id", [(1, "p"), (2, "p"), (9, "p")]),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_short_ids_join_as_the_real_ones_do(spark, table, tmp_dir):
    tables = order_tables(table)
    tables.pop("line_offers")
    keys = privacy.release_with_short_ids(tables, f"{tmp_dir}/out", f"{tmp_dir}/keys")
    assert rows(keys.filter("id_kind = 'customer'")) == [
        ("customer", "Bo", "C000001", 1), ("customer", "ann", "C000002", 2), ("customer", "bo", "C000003", 3), ("customer", "lost", "C000004", 1)]
    released = read_tables(spark, f"{tmp_dir}/out")
    real = {row.short_id: row.source_id for row in keys.collect()}
    assert len(real) == keys.count()
    for name, table in tables.items():
        ids = [i for i, c in enumerate(table.columns) if c in privacy.SHORT_IDS]
        back = [tuple(real.get(v) if i in ids else v for i, v in enumerate(row)) for row in released[name].collect()]
        assert sorted(back, key=str) == rows(table), name


def test_long_numbers_keep_their_digits(spark):
    ids = spark.range(100, 112).selectExpr("cast(id as string)")
    assert [r.short_id for r in privacy.short_ids(ids, "N%01d").orderBy("source_id").collect()][-3:] == ["N10", "N11", "N12"]


def test_erased_customers_take_their_orders_along(spark, table, tmp_dir):
    tables = order_tables(table)
    asked = spark.createDataFrame([("bo",), ("bo",), ("nobody",), (None,)], "customer_id string")
    report = rows(privacy.erase_customers(tables, asked, tmp_dir))
    assert report == [("buyers", 3, 1, 2), ("line_offers", 3, 1, 2), ("payments", 3, 2, 1), ("purchase_lines", 4, 2, 2),
                      ("purchases", 5, 2, 3), ("reviews", 2, 1, 1)]
    left = read_tables(spark, tmp_dir, SCHEMAS)
    assert rows(left["purchases"].select("order_id", "customer_id")) == [("w", "lost"), ("y", "ann"), ("z", None)]
    again = privacy.erase_customers(left, asked, f"{tmp_dir}/again")
    assert again.agg({"rows_erased": "sum"}).first()[0] == 0
