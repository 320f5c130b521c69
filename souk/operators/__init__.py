"""Read-side operators: catalog, pricing, accounts, carts, orders, reviews, returns, chat, dashboards, quality."""
