"""Every sort order of the review feed, including NULL dates and the fallback, against DuckDB."""

from __future__ import annotations

import pytest

from souk.operators import reviews
from tests.helpers import duck_rows, spark_rows

ORDER_SQL = {
    "date_oldest": "r.date ASC NULLS FIRST",
    "date_newest": "r.date DESC NULLS LAST",
    "rating_low": "r.rating ASC NULLS FIRST",
    "anything": "r.date DESC NULLS LAST",
}

FEED_SQL = """
SELECT r.review_id, r.product_id, l.title AS product_title, a.name AS reviewer_name, r.rating, r.description, r.image,
       r.date, row_number() OVER (ORDER BY {order}, r.review_id)::BIGINT AS position
FROM reviews r JOIN listings l ON l.product_id = r.product_id JOIN accounts a ON a.user_id = r.customer_id
{where}
"""


@pytest.mark.parametrize("sort_by", sorted(ORDER_SQL))
def test_feed_order(spark, data_root, sort_by):
    folder = f"{data_root}/odd"
    got = spark_rows(reviews.review_feed(spark, folder, sort_by=sort_by))
    _, expected = duck_rows(folder, FEED_SQL.format(order=ORDER_SQL[sort_by], where=""),
                            ["reviews", "listings", "accounts"])
    assert got == expected


def test_feed_filters(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = spark_rows(reviews.review_feed(spark, folder, rating=5, sort_by="date_oldest"))
    _, expected = duck_rows(folder, FEED_SQL.format(order=ORDER_SQL["date_oldest"], where="WHERE r.rating = 5"),
                            ["reviews", "listings", "accounts"])
    assert got == expected
