"""A plain serial model of the whole shop: one post after another changes ordinary dictionaries."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.serial import ADDRESS_FIELDS, fold, parse_int, role_of

STATUSES = {"Pending", "Confirmed", "Handed to delivery partner", "Shipped", "Delivered", "Cancelled", "Denied"}


def blank(raw):
    return raw is None or not raw.strip()


def money(raw, default):
    """(value, readable) of a price field."""
    if blank(raw):
        return default, True
    ok = re.fullmatch(r"-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", raw.strip()) and abs(Decimal(raw.strip())) < 10**8
    return (Decimal(raw.strip()), True) if ok else (None, False)


def prices(form):
    """(price, discount, deadline), or None if they cannot be taken."""
    price, a = money(form["price"], Decimal(0))
    discount, b = money(form["discount_price"], None)
    deadline, c = None, True
    if not blank(form["discount_end"]):
        try:
            c = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d", form["discount_end"].strip(), re.ASCII)
            deadline = dt.datetime.strptime(form["discount_end"].strip(), "%Y-%m-%dT%H:%M")
        except ValueError:
            c = False
    if not (a and b and c) or discount is not None and discount >= price:
        return None
    return price, discount, deadline


def elements(form):
    """The variant rows of a post as (id, has id, color, size, stock); stock is None for a malformed one."""
    sizes, stocks, ids = (form[k] or [] for k in ("sizes", "stocks", "variant_ids"))
    for i, color in enumerate(form["colors"] or []):
        raw_id = ids[i] if i < len(ids) else None
        size, raw = (x[i] if i < len(x) else None for x in (sizes, stocks))
        stock = parse_int(raw, 32) if size is not None else None
        yield parse_int(raw_id), not blank(raw_id), color, size, stock if stock is not None and stock >= 0 else None


class Shop:
    def __init__(self, tables):
        t = {name: [r.asDict(True) for r in rows] for name, rows in tables.items()}
        self.roles = {a["user_id"]: a["roles"] or [] for a in t["accounts"]}
        self.accounts = {a["user_id"]: a for a in t["accounts"]}
        self.listings = {p["product_id"]: p for p in t["listings"]}
        self.variants = {v["variant_id"]: v for v in t["variants"]}
        self.carts, self.wishes = {}, {(w["customer_id"], w["variant_id"]) for w in t["wishlist_lines"]}
        for c in t["cart_lines"]:
            key = c["customer_id"], c["variant_id"]
            self.carts[key] = self.carts.get(key, 0) + c["quantity"]
        self.orders = {o["order_id"] for o in t["purchases"]}
        self.lines = {(p["order_id"], p["variant_id"]): p["item_status"] for p in t["purchase_lines"]}
        self.claims = {c["return_id"]: c for c in t["claims"]}
        self.reviews = [(r["product_id"], r["customer_id"]) for r in t["reviews"]]
        self.messages = [(m["customer_id"], m["return_id"], m["text"]) for m in t["messages"]]
        self.addresses = {a["address_id"]: a for a in t["addresses"]}
        self.new = 0

    def new_id(self):
        self.new -= 1
        return self.new

    def taken(self, kind, value, user):
        return any(fold(a[kind]) == fold(value) for u, a in self.accounts.items() if u != user)

    def apply(self, post):
        """(accepted, order total)"""
        f, actor = post["form"], post["actor_id"]
        if actor is None and post["action"] != "register":
            return False, None
        done = getattr(self, post["action"])(f, actor, role_of(self.roles.get(actor)), post["posted_at"])
        return done if isinstance(done, tuple) else (bool(done), None)

    def register(self, f, actor, role, at):
        if any(f[k] is None or len(f[k]) > n for k, n in (("name", 100), ("email", 100), ("username", 50))):
            return False
        if self.taken("email", f["email"], None) or self.taken("username", f["username"], None):
            return False
        self.accounts[self.new_id()] = {k: f[k] for k in ("name", "email", "username")}
        return True

    def update_profile(self, f, actor, role, at):
        if actor not in self.accounts or any(f[k] is None for k in ("name", "email", "username")):
            return False
        if self.taken("email", f["email"], actor) or self.taken("username", f["username"], actor):
            return False
        self.accounts[actor] |= {k: f[k] for k in ("name", "email", "username")}
        return True

    def may_change(self, f, actor):
        product = self.listings.get(parse_int(f["product_id"]))
        return product if product and ("admin" in self.roles.get(actor, []) or product["vendor_id"] == actor) else None

    def edit_product(self, f, actor, role, at):
        product = self.may_change(f, actor)
        if not product or not (new := prices(f)):
            return False
        product["price"], product["discount_price"], product["discount_deadline"] = new
        for variant, has_id, color, size, stock in elements(f):
            known = self.variants.get(variant)
            if stock is None or has_id and (not known or known["product_id"] != product["product_id"]):
                continue
            row = {"product_id": product["product_id"], "color": color, "size": size, "stock": stock}
            self.variants[variant if has_id else self.new_id()] = row
        if f["images"] is not None:
            product["image_urls"] = [u for u in f["images"] if not blank(u)]
        return True

    def add_product(self, f, actor, role, at):
        vendor = parse_int(f["vendor_id"]) if role == "admin" else actor if role == "vendor" else None
        rows = list(elements(f))
        warranty = blank(f["warranty"]) or parse_int(f["warranty"], 32) is not None
        if vendor is None or "vendor" not in self.roles.get(vendor, []) or blank(f["title"]) or blank(f["category"]) or not warranty:
            return False
        if not (new := prices(f)) or any(r[4] is None for r in rows):
            return False
        product = self.new_id()
        self.listings[product] = {"vendor_id": vendor, "price": new[0], "discount_price": new[1], "discount_deadline": new[2],
                                  "image_urls": [u for u in f["images"] or [] if not blank(u)]}
        for _, _, color, size, stock in rows:
            self.variants[self.new_id()] = {"product_id": product, "color": color, "size": size, "stock": stock}
        return True

    def delete_product(self, f, actor, role, at):
        if not self.may_change(f, actor):
            return False
        gone = parse_int(f["product_id"])
        del self.listings[gone]
        variants = {v for v, row in self.variants.items() if row["product_id"] == gone}
        claims = {c for c, row in self.claims.items() if row["variant_id"] in variants}
        self.variants = {v: row for v, row in self.variants.items() if v not in variants}
        self.carts = {k: q for k, q in self.carts.items() if k[1] not in variants}
        self.wishes = {k for k in self.wishes if k[1] not in variants}
        self.lines = {k: s for k, s in self.lines.items() if k[1] not in variants}
        self.reviews = [r for r in self.reviews if r[0] != gone]
        self.claims = {c: row for c, row in self.claims.items() if c not in claims}
        self.messages = [m for m in self.messages if m[1] not in claims]
        return True

    def cart(self, f, role, change):
        variant, raw = parse_int(f["variant_id"]), f["quantity"]
        quantity = None if raw is None else parse_int(raw, 32)
        if role != "customer" or variant not in self.variants or raw is not None and (quantity is None or quantity <= 0):
            return False
        return change(variant, quantity)

    def add_to_cart(self, f, actor, role, at):
        def add(variant, quantity):
            held = self.carts.get((actor, variant), 0) + (quantity or 1)
            if held > self.variants[variant]["stock"]:
                return False
            self.carts[actor, variant] = held
            return True
        return self.cart(f, role, add)

    def set_cart_quantity(self, f, actor, role, at):
        def change(variant, quantity):
            if quantity and (actor, variant) in self.carts:
                self.carts[actor, variant] = quantity
            return bool(quantity)
        return self.cart(f, role, change)

    def remove_from_cart(self, f, actor, role, at):
        return self.cart(f, role, lambda variant, _: (self.carts.pop((actor, variant), None), True)[1])

    def add_to_wishlist(self, f, actor, role, at):
        variant = parse_int(f["variant_id"])
        ok = role == "customer" and variant in self.variants
        self.wishes |= {(actor, variant)} if ok else set()
        return ok

    def remove_from_wishlist(self, f, actor, role, at):
        variant = parse_int(f["variant_id"])
        ok = role == "customer" and variant in self.variants
        self.wishes -= {(actor, variant)} if ok else set()
        return ok

    def checkout(self, f, actor, role, at):
        card = parse_int(f["card_number_length"], 32)
        if role != "customer" or all(a["user_id"] != actor for a in self.addresses.values()):
            return False
        if f["payment_method"] == "card" and (card is None or card < 16) or f["payment_method"] == "paypal" and blank(f["paypal_email"]):
            return False
        lines = {v: q for (c, v), q in self.carts.items() if c == actor and v in self.variants and self.variants[v]["product_id"] in self.listings}
        if not lines or any(q > self.variants[v]["stock"] for v, q in lines.items()):
            return False
        total = Decimal(0)
        for variant, quantity in lines.items():
            product = self.listings[self.variants[variant]["product_id"]]
            lower = product["discount_price"] is not None and (product["discount_deadline"] is None or product["discount_deadline"] > at)
            total += quantity * product["discount_price" if lower else "price"]
            self.variants[variant]["stock"] -= quantity
        order = self.new_id()
        self.orders.add(order)
        self.lines |= {(order, v): "Pending" for v in lines}
        self.carts = {k: q for k, q in self.carts.items() if k[0] != actor}
        return True, (total * Decimal("1.08")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    def set_item_status(self, f, actor, role, at):
        line = parse_int(f["order_id"]), parse_int(f["variant_id"])
        product = self.listings.get(self.variants.get(line[1], {}).get("product_id"), {})
        if line not in self.lines or product.get("vendor_id") != actor or f["status"] not in STATUSES:
            return False
        self.lines[line] = f["status"]
        return True

    def add_review(self, f, actor, role, at):
        product, rating = parse_int(f["product_id"]), parse_int(f["rating"], 32)
        if role != "customer" or product not in self.listings or rating not in range(1, 6) or f["description"] is None or (product, actor) in self.reviews:
            return False
        self.reviews.append((product, actor))
        return True

    def create_claim(self, f, actor, role, at):
        ids = {k: None if blank(f[k]) else parse_int(f[k]) for k in ("order_id", "variant_id")}
        if role != "customer" or f["demand"] not in ("Return", "Refund", "Warranty") or f["title"] is None:
            return False
        if not blank(f["order_id"]) and ids["order_id"] not in self.orders or not blank(f["variant_id"]) and ids["variant_id"] not in self.variants:
            return False
        self.claims[self.new_id()] = ids | {"customer_id": actor, "status": "Pending"}
        return True

    def set_claim_status(self, f, actor, role, at):
        claim = self.claims.get(parse_int(f["return_id"]))
        if "admin" not in self.roles.get(actor, []) or not claim or f["status"] is None:
            return False
        claim["status"] = f["status"]
        return True

    def send_message(self, f, actor, role, at):
        def loose(name):
            return None if f[name] is None or f[name].strip().lower() in ("", "none", "null") else parse_int(f[name])
        if role is None:
            return False
        if not f["reason"]:
            vendor, admin, claim = loose("vid"), loose("aid"), loose("rid")
        elif f["reason"] == "question":
            vendor, admin, claim = loose("vid_choice"), None, None
        else:
            vendor, admin, claim = None, loose("aid_choice"), loose("return_choice")
        customer = actor if role == "customer" else loose("cid")
        vendor, admin = actor if role == "vendor" else vendor, actor if role == "admin" else admin
        if customer is None or vendor is None and admin is None:
            return False
        self.messages.append((customer, claim, f["text"]))
        return True

    def save_address(self, f, actor, role, at):
        address = parse_int(f["address_id"])
        if not blank(f["address_id"]) and self.addresses.get(address, {}).get("user_id") != actor or any(blank(f[k]) for k in ADDRESS_FIELDS):
            return False
        default = f["is_default"] == "1"
        if not blank(f["address_id"]) and default:
            self.clear_defaults(actor)
        self.addresses[self.new_id() if blank(f["address_id"]) else address] = {"user_id": actor, "city": f["city"], "is_default": default}
        return True

    def clear_defaults(self, actor):
        for a in self.addresses.values():
            if a["user_id"] == actor:
                a["is_default"] = False

    def set_default_address(self, f, actor, role, at):
        self.clear_defaults(actor)
        chosen = self.addresses.get(parse_int(f["address_id"]), {})
        if chosen.get("user_id") == actor:
            chosen["is_default"] = True
        return True

    def delete_address(self, f, actor, role, at):
        if self.addresses.get(parse_int(f["address_id"]), {}).get("user_id") == actor:
            del self.addresses[parse_int(f["address_id"])]
        return True
