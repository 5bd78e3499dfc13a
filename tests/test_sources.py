import os

import pytest
from tillroll.functions.dates import hour_start
from tillroll.sources.csv import read_csv, read_table_csv
from tillroll.sources.snapshot import  load


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


HEADER = ("review_id,order_id,review_score,review_comment_title,review_comment_message,"
          "review_creation_date,review_answer_timestamp\n")


def test_csv_keeps_text_and_tells_null_from_empty(spark, tmp_path):
    path = str(tmp_path / "reviews.csv")
    # made-up review rows: a comma, doubled quotes, a backslash, a line break, an emoji,
    # edge spaces, an empty string and a NULL
    _write(path, HEADER
           + 'r1,o1,5,"a, b","say ""hi""\nnext \\ line 🎉",2018-01-02 00:00:00,\n'
           + 'r2,o2,1,"",  padded  ,2018-01-03 00:00:00,2018-01-04 10:11:12\n')
    rows = sorted(read_table_csv(spark, path, "reviews").collect())
    assert rows[0].review_comment_title == "a, b"
    assert rows[0].review_comment_message == 'say "hi"\nnext \\ line 🎉'
    assert rows[0].review_answer_timestamp is None
    assert rows[1].review_comment_title == "" and rows[1].review_comment_message == "  padded  "
    assert rows[1].review_score == 1


@pytest.mark.parametrize("bad", [
    "r1,o1,5,t,m,2018-01-02 00:00:00\n",                 # a field short
    "r1,o1,five,t,m,2018-01-02 00:00:00,\n",              # a score that is not a number
    "r1,o1,5,t,m,2018-13-45 00:00:00,\n",                 # a date that does not exist
])
def test_malformed_record_fails_the_read(spark, tmp_path, bad):
    path = str(tmp_path / "bad.csv")
    _write(path, HEADER + "r0,o0,4,t,m,2018-01-01 00:00:00,\n" + bad)
    with pytest.raises(Exception):
        read_table_csv(spark, path, "reviews").collect()


def test_csv_exports_load_and_publish(spark, odd_dir, tmp_path):
    from tillroll.operators.quarantine import kept_folder, quarantine
    from tillroll.plans.loading import raw_tables
    from tillroll.sources.csv import write_csv
    from tillroll.sources.snapshot import snapshot_counts
    out = str(tmp_path / "q")
    quarantine(spark, raw_tables(spark, odd_dir), out)
    clean = raw_tables(spark, kept_folder(spark, out))
    src = str(tmp_path / "csv")
    for name, df in clean.items():
        write_csv(df, os.path.join(src, f"{name}.csv"))
    result = load(spark, src, str(tmp_path / "target"), fmt="csv")
    assert result.action == "loaded" and all(r[3] for r in result.report)
    counts = snapshot_counts(spark, result.snapshot)
    assert counts == {name: df.count() for name, df in clean.items()}


def test_csv_rejects_a_number_with_a_comma(spark, tmp_path):
    path = str(tmp_path / "money.csv")
    for value, right in (("1.50", True), ("", True), ("1,5", False)):
        with open(path, "w", encoding="utf-8") as out:
            out.write(f'id,price\na,"{value}"\n' if value else "id,price\na,\n")
        rows = read_csv(spark, path, "id string, price decimal(12,2)")
        if right:
            assert str(rows.first().price) == (value or "None")
        else:
            with pytest.raises(Exception, match="price holds no number"):
                rows.collect()


def test_hour_start_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # This local hour was skipped when clocks went forward.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = spark.sql("SELECT timestamp_ntz'2017-10-15 00:30:00' AS t").select(
            hour_start("t").cast("string").alias("hour")).first()
        assert row.hour == "2017-10-15 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
