"""Declared schemas of the shop's tables.

State tables are a snapshot; ``form_posts`` is the raw log of submitted forms. Ids are 64-bit, money is
decimal(10,2) and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Sums of money times quantity keep their cents exactly.
MONEY_SUM = T.DecimalType(20, 2)
TS = T.TimestampNTZType()
STRINGS = T.ArrayType(T.StringType(), True)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()

ACCOUNTS = _schema(("user_id", L), ("name", S), ("email", S), ("username", S), ("roles", STRINGS))
LISTINGS = _schema(("product_id", L), ("vendor_id", L), ("title", S), ("description", S), ("category", S),
                   ("warranty_period", I), ("price", MONEY), ("discount_price", MONEY),
                   ("discount_deadline", TS), ("image_urls", STRINGS))
VARIANTS = _schema(("variant_id", L), ("product_id", L), ("size", S), ("color", S), ("stock", I))
CART_LINES = _schema(("cart_id", L), ("customer_id", L), ("variant_id", L), ("quantity", I))
WISHLIST_LINES = _schema(("wishlist_id", L), ("customer_id", L), ("variant_id", L))
PURCHASES = _schema(("order_id", L), ("customer_id", L), ("order_status", S), ("total_price", MONEY),
                    ("ordered_at", TS), ("delivered_at", TS))
PURCHASE_LINES = _schema(("order_id", L), ("variant_id", L), ("quantity", I), ("price_paid", MONEY),
                         ("item_status", S))
CLAIMS = _schema(("return_id", L), ("customer_id", L), ("order_id", L), ("variant_id", L), ("title", S),
                 ("description", S), ("demand", S), ("status", S), ("images", S), ("date", TS))
REVIEWS = _schema(("review_id", L), ("product_id", L), ("customer_id", L), ("rating", I), ("description", S),
                  ("image", S), ("date", TS))
MESSAGES = _schema(("chat_id", L), ("sender_id", L), ("customer_id", L), ("vendor_id", L), ("admin_id", L),
                   ("return_id", L), ("text", S), ("image", S), ("timestamp", TS))
ADDRESSES = _schema(("address_id", L), ("user_id", L), ("receiver_name", S), ("contact_number", S),
                    ("address_line1", S), ("address_line2", S), ("city", S), ("state", S), ("zip_code", S),
                    ("address_type", S), ("is_default", B))

# Raw form fields as the browser sent them: strings, plus parallel string lists of a product feed.
FORM_STRING_FIELDS = (
    "variant_id", "quantity", "product_id", "order_id", "status", "rating", "title", "description", "demand",
    "return_id", "payment_method", "card_number_length", "paypal_email", "cid", "vid", "aid", "rid",
    "vid_choice", "aid_choice", "return_choice", "reason", "text", "address_id", "receiver_name",
    "contact_number", "address_line1", "city", "state", "zip_code", "address_type", "is_default", "name",
    "email", "username", "role", "vendor_id", "category", "warranty", "price", "discount_price", "discount_end",
)
FORM_LIST_FIELDS = ("images", "variant_ids", "colors", "sizes", "stocks")
FORM = T.StructType([T.StructField(n, S, True) for n in FORM_STRING_FIELDS]
                    + [T.StructField(n, STRINGS, True) for n in FORM_LIST_FIELDS])
FORM_POSTS = _schema(("seq", L), ("posted_at", TS), ("actor_id", L), ("action", S), ("form", FORM))

STATE_SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "listings": LISTINGS,
    "variants": VARIANTS,
    "cart_lines": CART_LINES,
    "wishlist_lines": WISHLIST_LINES,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "claims": CLAIMS,
    "reviews": REVIEWS,
    "messages": MESSAGES,
    "addresses": ADDRESSES,
}
SCHEMAS: dict[str, T.StructType] = {**STATE_SCHEMAS, "form_posts": FORM_POSTS}

# Primary keys, used by the quality checks and to label rows.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("user_id",),
    "listings": ("product_id",),
    "variants": ("variant_id",),
    "cart_lines": ("cart_id", "variant_id"),
    "wishlist_lines": ("wishlist_id", "variant_id"),
    "purchases": ("order_id",),
    "purchase_lines": ("order_id", "variant_id"),
    "claims": ("return_id",),
    "reviews": ("review_id",),
    "messages": ("chat_id",),
    "addresses": ("address_id",),
}

# Order and order-line statuses; the first five are milestones in rank order.
ORDER_STATUSES = ("Pending", "Confirmed", "Handed to delivery partner", "Shipped", "Delivered",
                  "Cancelled", "Denied")
MILESTONES = ORDER_STATUSES[:5]
DEMANDS = ("Return", "Refund", "Warranty")
ADDRESS_TYPES = ("Home", "Office")
ROLES = ("customer", "vendor", "admin")
