from tillroll.operators.quarantine import quarantine
from tillroll.plans.loading import raw_tables


def test_distinct_rows_are_computed_once(spark, small_dir, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    tables = raw_tables(spark, small_dir)
    sellers = tables["sellers"]
    rows = sellers.count()
    quarantine(spark, tables | {"sellers": sellers.mapInArrow(counted, sellers.schema)}, str(tmp_path / "out"))
    assert read.value == 2 * rows  # once to split them, once to count them
