"""tiffin: restaurant order analytics on Spark.

Orders arrive as JSON messages on a topic. tiffin lands the raw records,
parses and validates them, widens each order into per-item columns from a
configurable menu, and reports revenue, best sellers, payment mix and the
latest orders, in batch and with Structured Streaming. It also assembles
and checks orders from the order form's drafts and publishes them.
"""

from tiffin.menu import DEFAULT_MENU, Menu

__all__ = ["DEFAULT_MENU", "Menu"]
