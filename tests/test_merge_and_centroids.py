import pytest
from tillroll.operators import lookup
from tillroll.sources import merge
from tillroll.sources.merge import merge_batch, publish_version, read_current, read_version


def test_merge_replaces_changed_rows_and_keeps_the_others(spark, tmp_path):
    root = str(tmp_path / "table")
    columns = "id int, name string"
    merge_batch(spark, root, spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], columns), ["id"])
    batch = spark.createDataFrame([(2, "new"), (3, None), (4, "d")], columns)
    result = merge_batch(spark, root, batch, ["id"])
    assert (result.inserted, result.updated, result.unchanged, result.rows_after) == (1, 1, 1, 4)
    assert sorted(map(tuple, read_current(spark, root, batch.schema).collect())) == \
        [(1, "a"), (2, "new"), (3, None), (4, "d")]


def test_a_small_merge_leaves_the_other_buckets_files(spark, tmp_path):
    root = str(tmp_path / "table")
    data = spark.range(500).selectExpr("id", "'old' AS name")
    publish_version(spark, data, root, ["id"], buckets=8)
    before = read_version(spark, root)
    result = merge_batch(spark, root, spark.createDataFrame([(7, "new"), (8, "old")], data.schema), ["id"])
    after = read_version(spark, root)
    assert (result.updated, result.unchanged, result.rows_after) == (1, 1, 500)
    assert len(before.parts) == 8 and sum(before.parts[b] != after.parts[b] for b in before.parts) == 1
    rows = dict(map(tuple, read_current(spark, root, data.schema).collect()))
    assert len(rows) == 500 and [i for i, name in rows.items() if name == "new"] == [7]
    assert merge_batch(spark, root, data.limit(0), ["id"]).version == result.version


def test_merge_shuffles_only_rows_whose_key_is_in_the_batch(spark, tmp_path, monkeypatch):
    root, shuffled = str(tmp_path / "items"), []
    data = spark.range(1000).selectExpr("id", "'old' AS value")
    publish_version(spark, data, root, ["id"], buckets=2)
    publish = merge.publish_parts

    def noted(spark, df, *rest):
        shuffled.append(df.count())
        return publish(spark, df, *rest)
    monkeypatch.setattr(merge, "publish_parts", noted)
    result = merge_batch(spark, root, spark.createDataFrame([(7, "new"), (8, "new"), (2000, "new")], data.schema), ["id"])
    assert (result.inserted, result.updated, result.rows_after) == (1, 2, 1001) and shuffled == [3]
    assert read_current(spark, root, data.schema).where("value = 'new'").count() == 3


def test_lookup_finds_the_same_rows_with_many_keys_as_with_few(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c")], "id long, value string")
    keys = spark.createDataFrame([("c",), (None,), ("x",)], "value string")
    for most in (10, 0):
        monkeypatch.setattr(lookup, "MOST_HASHES", most)
        found = lookup.Lookup(keys, ["value"])
        assert [tuple(r) for r in found.rows(df).collect()] == [(3, "c"), (3, "c")]
        assert found.near(df).count() + found.far(df).count() == 4
