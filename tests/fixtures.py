"""Small event logs built in tests, with known feature rows.

Day ``t`` is 2024-02-20 plus ``t`` days, so histories cross the leap day. A
listed day has ``t + 1`` payments or ``t + 101`` views, so every lag value
names its series and day. All events share one user, to catch distinct
counting where rows must be counted.
"""

from __future__ import annotations

import datetime as dt

from daypulse.sources.tables import EVENT_SCHEMA, SHOP_SCHEMA

DAY0 = dt.date(2024, 2, 20)


def day(t: int) -> dt.date:
    return DAY0 + dt.timedelta(days=t)


def events(plan: dict, offset: int) -> list[tuple]:
    """Rows ``(shop, user, timestamp, received_at)``: ``t + offset`` rows on day ``t``."""
    rows = []
    for shop, days in plan.items():
        for t in days:
            when = dt.datetime.combine(day(t), dt.time(12, 0))
            rows += [(shop, 7, when, when)] * (t + offset)
    return rows


def shop_row(shop: int, city: str = "Town") -> tuple:
    return (shop, city, 1, 5, 3, 10, 1, "Food", "Cafe", None)


# Strict preset: payment days and view days per shop.
STRICT_PAY = {
    1: range(0, 20), 2: range(0, 16), 3: range(0, 17), 4: [t for t in range(20) if t != 3],
    5: range(0, 20), 6: range(0, 20), 7: range(0, 20), 8: range(0, 20), 10: range(3, 20), None: range(0, 20),
}
STRICT_VIEW = {
    1: range(0, 20), 2: range(0, 16), 3: range(0, 17), 4: range(0, 20), 5: [t for t in range(20) if t != 17],
    6: range(0, 20), 7: range(0, 20), 9: range(0, 20), 10: range(0, 20), None: range(0, 20),
}
# Expected output days per shop; shop 7 has two directory rows.
STRICT_EXPECTED = {1: [16, 17, 18, 19], 3: [16], 4: [18, 19], 5: [16, 17], 7: [16, 16, 17, 17, 18, 18, 19, 19], 10: [19]}
STRICT_SHOPS = [shop_row(s) for s in (1, 2, 3, 4, 5, 7, 7, 8, 9, 10)]

# Zero-fill preset.
ZERO_PAY = {21: [0, 90, 91, 121], 22: [0, 91, 120]}
ZERO_VIEW = {21: [90, 120]}


def frames(spark, pay_plan, view_plan, shops=(), null_time_shop=None):
    pay = events(pay_plan, 1)
    if null_time_shop is not None:
        pay.append((null_time_shop, 7, None, dt.datetime(2024, 3, 1)))
    return (
        spark.createDataFrame(pay, EVENT_SCHEMA),
        spark.createDataFrame(events(view_plan, 101), EVENT_SCHEMA),
        spark.createDataFrame(list(shops), SHOP_SCHEMA),
    )
