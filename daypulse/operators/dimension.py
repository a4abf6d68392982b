"""Joining shop attributes onto daily or feature rows.

The shop directory grows with the data, so no broadcast is forced: Spark picks
one from measured sizes, and otherwise a sort-merge join, whose skewed
partitions adaptive execution splits. Feature rows arrive hash-partitioned by
shop from the lag window, so then only the directory is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.sources.tables import SHOP_ATTRIBUTES

KEY = "shop_id"


def attach_attributes(
    rows: DataFrame,
    shops: DataFrame,
    *,
    key: str = KEY,
    attributes: Sequence[str] = SHOP_ATTRIBUTES,
) -> DataFrame:
    """Inner join of ``rows`` with the shop directory on ``key``.

    A shop without a directory row disappears; a shop with two rows gives two
    output rows per input row. Attribute values are copied unchanged.
    """
    dim = shops.select(key, *attributes).where(F.col(key).isNotNull())
    return rows.join(dim, key, "inner")
