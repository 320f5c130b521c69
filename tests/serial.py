"""Plain-Python serial models of the change jobs: requests applied one at a time in seq order.

They read collected rows of small tables and define the expected results of the Spark jobs.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

INT_RE = re.compile(r"-?[0-9]+")


def parse_int(raw, bits=64):
    if raw is None:
        return None
    s = raw.strip()
    if not INT_RE.fullmatch(s):
        return None
    value = int(s)
    limit = 1 << (bits - 1)
    return value if -limit <= value < limit else None


def role_of(roles):
    roles = roles or []
    for r in ("admin", "vendor", "customer"):
        if r in roles:
            return r
    return None


def fold(v):
    return None if v is None else v.lower().rstrip(" ")


def distinct_posts(posts, *actions):
    seen, out = set(), []
    for p in sorted(posts, key=lambda p: p["seq"]):
        if p["seq"] in seen or (actions and p["action"] not in actions):
            continue
        seen.add(p["seq"])
        out.append(p)
    return out


def cart_lines_after(accounts, variants, cart_lines, posts):
    roles = {a["user_id"]: role_of(a["roles"]) for a in accounts}
    stock = {v["variant_id"]: v["stock"] for v in variants}
    held = {}
    for c in cart_lines:
        key = (c["customer_id"], c["variant_id"])
        held[key] = held.get(key, 0) + c["quantity"]
    for p in distinct_posts(posts, "add_to_cart", "set_cart_quantity", "remove_from_cart"):
        form = p["form"]
        if roles.get(p["actor_id"]) != "customer":
            continue
        vid = parse_int(form["variant_id"])
        if vid not in stock:
            continue
        raw = form["quantity"]
        qty = 1 if raw is None and p["action"] == "add_to_cart" else parse_int(raw, 32)
        if (raw is not None and (qty is None or qty <= 0)) or (p["action"] == "set_cart_quantity" and qty is None):
            continue
        key = (p["actor_id"], vid)
        if p["action"] == "add_to_cart":
            current = held.get(key, 0)
            if current + qty <= stock[vid]:
                held[key] = current + qty
        elif p["action"] == "set_cart_quantity":
            if key in held:
                held[key] = qty
        else:
            held.pop(key, None)
    return {k: v for k, v in held.items()}


def wishlist_lines_after(accounts, variants, wishlist_lines, posts):
    roles = {a["user_id"]: role_of(a["roles"]) for a in accounts}
    known = {v["variant_id"] for v in variants}
    lines = {(w["customer_id"], w["wishlist_id"], w["variant_id"]) for w in wishlist_lines}
    lowest = {}
    for c, w, _ in lines:
        lowest[c] = min(lowest.get(c, w), w)
    for p in distinct_posts(posts, "add_to_wishlist", "remove_from_wishlist"):
        c, vid = p["actor_id"], parse_int(p["form"]["variant_id"])
        if roles.get(c) != "customer" or vid not in known:
            continue
        if p["action"] == "add_to_wishlist":
            lines.add((c, lowest.get(c), vid))
        else:
            lines = {line for line in lines if not (line[0] == c and line[2] == vid)}
    return lines


def registrations(accounts, posts):
    emails = {fold(a["email"]) for a in accounts}
    names = {fold(a["username"]) for a in accounts}
    out = {}
    for p in distinct_posts(posts, "register"):
        f = p["form"]
        if any(f[k] is None or len(f[k]) > n for k, n in (("name", 100), ("email", 100), ("username", 50))):
            out[p["seq"]] = "bad_field"
        elif fold(f["email"]) in emails or fold(f["username"]) in names:
            out[p["seq"]] = "taken"
        else:
            out[p["seq"]] = None
            emails.add(fold(f["email"]))
            names.add(fold(f["username"]))
    return out


def profile_edits(accounts, posts):
    ids = {a["user_id"] for a in accounts}
    held = {"email": {}, "username": {}}
    for a in accounts:
        for k in held:
            held[k].setdefault(fold(a[k]), set()).add(a["user_id"])
    asked = {"email": {}, "username": {}}
    final = {}
    for p in distinct_posts(posts, "update_profile"):
        f, u = p["form"], p["actor_id"]
        if u not in ids or f["name"] is None or f["email"] is None or f["username"] is None:
            continue
        if any((held[k].get(fold(f[k]), set()) | asked[k].get(fold(f[k]), set())) - {u} for k in held):
            continue
        for k in held:
            asked[k].setdefault(fold(f[k]), set()).add(u)
        final[u] = (f["name"], f["email"], f["username"])
    return final


def allocation(variants, cart_lines):
    stock = {v["variant_id"]: v["stock"] for v in variants}
    carts = {}
    for c in cart_lines:
        if c["variant_id"] in stock:
            lines = carts.setdefault(c["customer_id"], {})
            lines[c["variant_id"]] = lines.get(c["variant_id"], 0) + c["quantity"]
    out = {}
    for customer in sorted(carts):
        lines = carts[customer]
        ok = all(q <= stock[v] for v, q in lines.items())
        if ok:
            for v, q in lines.items():
                stock[v] -= q
        out[customer] = (ok, sum(lines.values()))
    return out


def checkouts(accounts, addresses, variants, listings, cart_lines, posts):
    roles = {a["user_id"]: role_of(a["roles"]) for a in accounts}
    addressed = {a["user_id"] for a in addresses}
    stock = {v["variant_id"]: v["stock"] for v in variants}
    start_stock = dict(stock)
    product = {v["variant_id"]: v["product_id"] for v in variants}
    listing = {p["product_id"]: p for p in listings}
    carts = {}
    for c in cart_lines:
        v = c["variant_id"]
        if v in product and product[v] in listing:
            lines = carts.setdefault(c["customer_id"], {})
            lines[v] = lines.get(v, 0) + c["quantity"]
    out = {}
    for p in distinct_posts(posts, "checkout"):
        f, c = p["form"], p["actor_id"]
        method, card = f["payment_method"], parse_int(f["card_number_length"], 32)
        lines = carts.get(c, {})
        if c is None or roles.get(c) != "customer":
            reason = "not_customer"
        elif c not in addressed:
            reason = "no_address"
        elif method == "card" and (card is None or card < 16):
            reason = "card_number_short"
        elif method == "paypal" and (f["paypal_email"] is None or not f["paypal_email"].strip()):
            reason = "paypal_email_missing"
        elif not lines:
            reason = "empty_cart"
        elif any(q > start_stock[v] for v, q in lines.items()):
            reason = "stock_shortfall"
        elif any(q > stock[v] for v, q in lines.items()):
            reason = "out_of_stock"
        else:
            reason = None
        total = None
        if reason is None:
            subtotal = Decimal(0)
            for v, q in lines.items():
                item = listing[product[v]]
                price = item["price"]
                if item["discount_price"] is not None and (item["discount_deadline"] is None
                                                           or item["discount_deadline"] > p["posted_at"]):
                    price = item["discount_price"]
                subtotal += price * q
                stock[v] -= q
            total = (subtotal * Decimal("1.08")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            carts[c] = {}
        out[p["seq"]] = (c, reason, total)
    return out


ADDRESS_FIELDS = ("receiver_name", "contact_number", "address_line1", "city", "state", "zip_code")


def address_book(addresses, posts):
    book = {a["address_id"]: dict(a) for a in addresses}
    inserted = []
    touched = set()
    for p in distinct_posts(posts, "save_address", "set_default_address", "delete_address"):
        f, u = p["form"], p["actor_id"]
        if u is None:
            continue
        raw = f["address_id"]
        blank = raw is None or not raw.strip()
        aid = parse_int(raw)
        owned = aid in book and book[aid]["user_id"] == u
        mine = [a for a in list(book.values()) + inserted if a["user_id"] == u]
        flag = f["is_default"] == "1"
        if p["action"] == "save_address":
            if not blank and not owned:
                continue
            if any(f[k] is None or not f[k].strip() for k in ADDRESS_FIELDS):
                continue
            values = {k: f[k] for k in ADDRESS_FIELDS}
            values["address_type"] = f["address_type"] if f["address_type"] and f["address_type"].strip() else "Home"
            if blank:
                inserted.append(dict(values, address_id=None, user_id=u, is_default=flag))
            else:
                if flag:
                    for a in mine:
                        a["is_default"] = False
                book[aid].update(values)
                book[aid]["is_default"] = flag
        elif p["action"] == "set_default_address":
            for a in mine:
                a["is_default"] = False
            if owned:
                book[aid]["is_default"] = True
        else:
            if not owned:
                continue
            del book[aid]
        touched.add(u)
    final = [a for a in list(book.values()) + inserted if a["user_id"] in touched]
    return {(a["user_id"], a["address_id"], a["receiver_name"], a["city"], a["address_type"], a["is_default"])
            for a in final}
