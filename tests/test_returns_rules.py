"""Claim expiry at a moment: calendar-day lateness, month-end warranty arithmetic, missing parents."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from souk.operators import returns
from souk.sources import schemas as S
from souk.sources.store import Store

AS_OF = "2026-04-22 10:30:00"


def test_expiry_rules(spark):
    # Made-up orders and claims for the test.
    t = dt.datetime
    f = spark.createDataFrame
    store = Store.of(
        spark,
        purchases=f([(1, 9, "Delivered", D("1.00"), t(2026, 4, 1), t(2026, 4, 15, 23, 59)),   # 7 days before
                     (2, 9, "Delivered", D("1.00"), t(2026, 4, 1), t(2026, 4, 14, 0, 1)),     # 8 days before
                     (3, 9, "Shipped", D("1.00"), t(2026, 4, 1), None)], S.PURCHASES),
        variants=f([(10, 100, "S", "Red", 1), (11, 101, "S", "Red", 1)], S.VARIANTS),
        listings=f([(100, 5, "A", "d", "c", 1, D("1.00"), None, None, []),
                    (101, 5, "B", "d", "c", 3, D("1.00"), None, None, [])], S.LISTINGS),
        claims=f([
            (1, 9, 1, 10, "t", "d", "Return", "Pending", None, t(2026, 4, 16)),
            (2, 9, 2, 10, "t", "d", "Refund", "Complete", None, t(2026, 4, 16)),       # overwrites Complete
            (3, 9, 3, 10, "t", "d", "Return", "Pending", None, t(2026, 4, 16)),        # not delivered
            (4, 9, 1, 10, "t", "d", "Warranty", "Pending", None, t(2026, 3, 21, 10, 0)),  # +1 month < as_of
            (5, 9, 1, 10, "t", "d", "Warranty", "Pending", None, t(2026, 3, 31, 12, 0)),  # +1 month = Apr 30
            (6, 9, 1, 11, "t", "d", "Warranty", "Pending", None, t(2026, 1, 31, 10, 0)),  # +3 months = Apr 30
            (7, 9, None, 10, "t", "d", "Return", "Pending", None, t(2026, 4, 16)),     # no order
            (8, 9, 1, None, "t", "d", "Warranty", "Pending", None, t(2025, 1, 1)),     # no variant
            (9, 9, 1, 10, "t", "d", "Warranty", "Pending", None, None),                # no date
        ], S.CLAIMS))
    got = {r.return_id: (r.new_status, r.rule) for r in returns.expire_claims(spark, store, as_of=AS_OF).collect()}
    assert got == {1: ("Pending", None), 2: ("Rejected", "late"), 3: ("Pending", None), 4: ("Rejected", "warranty"),
                   5: ("Pending", None), 6: ("Pending", None), 7: ("Pending", None), 8: ("Pending", None),
                   9: ("Pending", None)}
