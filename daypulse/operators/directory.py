"""A clean shop directory: one row per shop and one spelling per city.

Shops listed twice repeat feature rows, and cities spelled in several ways are
split in reports. Both are settled here once, for all joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.functions.text import composed_name, normalized_name
from daypulse.sources.tables import SHOP_ATTRIBUTES, require_columns

KEY = "shop_id"
# The row with the highest values, compared in this order, is a shop's latest: reviews only accumulate.
LATEST_BY = ("comment_cnt", "score", "location_id", "per_pay", "shop_level", "category1", "category2", "category3", "city_name")


def split_directory(shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest row of each shop, and all other rows as distinct rows with their number of ``copies``.

    NULL counts as the lowest value. Rows without a shop are never kept.
    Equal rows are counted before they meet, so a shop listed very often is
    no burden on one task.
    """
    require_columns(shops, "shop_info", (KEY, *SHOP_ATTRIBUTES))
    versions = shops.groupBy(KEY, *SHOP_ATTRIBUTES).agg(F.count(F.lit(1)).alias("copies"))
    latest = shops.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(F.struct(*LATEST_BY)).alias("latest"))
    kept = latest.select(KEY, *[F.col(f"latest.{c}").alias(c) for c in SHOP_ATTRIBUTES])
    is_latest = F.coalesce(F.struct(*LATEST_BY).eqNullSafe(F.col("latest")), F.lit(False)) & F.col(KEY).isNotNull()
    rest = versions.join(latest, KEY, "left").withColumn("copies", F.col("copies") - is_latest.cast("long"))
    return kept, rest.where("copies > 0").select(KEY, *SHOP_ATTRIBUTES, "copies")


def common_spellings(shops: DataFrame) -> DataFrame:
    """``(alike, spelling)``: the most frequent spelling of each city, ties going to the smallest.

    Names are alike when only case, outer white space or the Unicode form of
    accents differ. Each distinct name is looked at once.
    """
    names = shops.where("city_name is not null").groupBy("city_name").agg(F.count(F.lit(1)).alias("n"))
    names = names.select(normalized_name("city_name").alias("alike"), composed_name("city_name").alias("spelling"), "n")
    names = names.groupBy("alike", "spelling").agg(F.sum("n").alias("n"))
    return names.groupBy("alike").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("spelling"))


def with_common_spelling(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """``rows`` with each ``city_name`` in its common spelling; NULL stays NULL."""
    named = rows.withColumn("alike", normalized_name("city_name")).join(spellings, "alike", "left")
    return named.withColumn("city_name", F.col("spelling")).select(*rows.columns)
