"""The clean shop directory on rows made up for the test, with its answer worked out by hand."""

from __future__ import annotations

from daypulse import jobs
from daypulse.operators.directory import common_spellings, split_directory, with_common_spelling
from daypulse.sources.tables import SHOP_SCHEMA


def row(shop, city, comments, score=3, tag=None):
    return (shop, city, 1, 5, score, comments, 1, "Food", "Cafe", tag)


ROWS = [
    row(1, "Orl\u00e9 ", 5), row(1, "ORL\u00c9", 9), row(1, "ORL\u00c9", 9), row(1, "Orl\u00e9", None, 5),
    row(2, "Orle\u0301", 4, tag="b"), row(2, "Orl\u00e9", 4, tag=None),
    row(3, None, None), row(4, "b", 1), row(5, "B", 1), row(None, "Orl\u00e9", 50),
]


def test_latest_row_and_common_spelling(spark):
    shops = spark.createDataFrame(ROWS, SHOP_SCHEMA)
    kept, rest = split_directory(shops)
    clean = with_common_spelling(kept, common_spellings(shops))
    assert clean.columns == shops.columns
    got = {r["shop_id"]: (r["city_name"], r["comment_cnt"], r["category3"]) for r in clean.collect()}
    assert got == {1: ("Orl\u00e9", 9, None), 2: ("Orl\u00e9", 4, "b"), 3: (None, None, None), 4: ("B", 1, None), 5: ("B", 1, None)}
    assert clean.count() == 5
    replaced = sorted(((r["shop_id"], r["comment_cnt"], r["copies"]) for r in rest.collect()), key=str)
    assert replaced == sorted([(1, 5, 1), (1, 9, 1), (1, None, 1), (2, 4, 1), (None, 50, 1)], key=str)
    again = with_common_spelling(split_directory(clean)[0], common_spellings(clean))
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect()))


def test_replaced_rows_are_written(spark, tmp_path):
    spark.createDataFrame(ROWS, SHOP_SCHEMA).write.parquet(str(tmp_path / "shop_info.parquet"))
    clean = jobs.clean_shop_directory(spark, str(tmp_path), str(tmp_path / "replaced"))
    replaced = spark.read.parquet(str(tmp_path / "replaced"))
    assert clean.count() + replaced.selectExpr("sum(copies)").first()[0] == len(ROWS)
