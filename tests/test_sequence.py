import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from estatemill.operators.sequence import keyed_sequence


def test_chunked_sequence_equals_plain_window(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"
        price = None if i % 11 == 0 else (i * 37) % 50
        rows.append((key, base + dt.timedelta(minutes=(i * 13) % 900), i % 2, i, price))
    rows.append(("hot", base, 0, 10_000, 5))
    df = spark.createDataFrame(rows, "k string, ts timestamp, p int, o bigint, price int")
    order = ["ts", "p", "o"]
    got = keyed_sequence(
        df, ["k"], order, F.floor(F.unix_micros("ts") / 3_600_000_000), lag_cols=["price"], last_nonnull_cols=["price"]
    )
    w = Window.partitionBy("k").orderBy(*order)
    ref = df.select(
        "k", "o",
        F.row_number().over(w).alias("seq"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).alias("seq_total"),
        F.lag("price").over(w).alias("prev_price"),
        F.last("price", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_nn_price"),
    )
    cols = ref.columns
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, ref.collect()))
