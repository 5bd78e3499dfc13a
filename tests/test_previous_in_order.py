import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillroll.operators.ordering import previous_in_order


def test_previous_order_with_one_heavy_person(spark):
    # made-up orders: person "p0" holds a third of all rows; some share an instant
    rng = random.Random(3)
    base = datetime(2018, 1, 1)
    rows = []
    for i in range(1800):
        person = "p0" if i % 3 == 0 else f"p{rng.randint(1, 200)}"
        rows.append((person, f"o{i:05d}", base + timedelta(hours=rng.randint(0, 500))))
    df = spark.createDataFrame(rows, "person string, order_id string, ts timestamp_ntz") \
        .repartition(6)
    order = [F.col("person"), F.col("ts"), F.col("order_id")]
    got = {r.order_id: r.prev_ts for r in
           previous_in_order(df, "person", order, ["ts"]).collect()}
    want, last = {}, {}
    for person, oid, ts in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        want[oid] = last.get(person)
        last[person] = ts
    assert got == want
