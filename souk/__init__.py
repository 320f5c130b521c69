"""souk: marketplace analytics on Spark.

DataFrame operators over a multi-vendor shop's tables: catalog search and pricing, carts and checkout,
orders and fulfilment, returns, reviews and support threads, data-quality checks, batch changes applied
from the raw form log, and Structured Streaming views of carts, orders and chats.
"""

from souk.sources.store import Store

__all__ = ["Store"]
