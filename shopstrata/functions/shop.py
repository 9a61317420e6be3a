"""Shop domain constants and column functions: event types, order lifecycle and page URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    try_url_decode,
    when,
)

# Click event types emitted by the shop.
EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "search", "product_click")

# Order statuses in lifecycle order. An open order transitions to the next status or is cancelled.
ORDER_STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled")
OPEN_STATUSES = ("placed", "paid", "shipped")

HOME_PAGE = "/home"
CHECKOUT_PAGE = "/checkout"
_PRODUCT_PAGE_PATTERN = r"\A/product/([0-9]+)(?:\?|\z)"
_SEARCH_PAGE_PATTERN = r"\A/search\?(?:[^#]*?&)??q=([^&#]+)"


def status_rank(status: Column) -> Column:
    """Return the lifecycle rank of a status: 0 if null, 1 to 5 if known, 6 otherwise."""
    rank = when(status.isNull(), 0)
    for position, known_status in enumerate(ORDER_STATUSES, start=1):
        rank = rank.when(status == known_status, position)
    return rank.otherwise(len(ORDER_STATUSES) + 1)


def order_event_sort_key() -> list[Column]:
    """Return the sort key for order events: event time (nulls first), lifecycle rank, status."""
    return [col("event_time"), status_rank(col("status")).alias("rank"), col("status")]


def is_valid_transition(from_status: Column, to_status: Column) -> Column:
    """Check whether the order lifecycle allows a direct transition between two statuses."""
    is_next_status = status_rank(to_status) == status_rank(from_status) + 1
    return from_status.isin(*OPEN_STATUSES) & (
        is_next_status | (to_status == "cancelled")
    )


def sku_of_page(page: Column | str) -> Column:
    """Return 'sku-N' for /product/N, with or without a query string, or null for other pages."""
    product_id = regexp_extract(page, _PRODUCT_PAGE_PATTERN, 1)
    return concat(lit("sku-"), nullif(product_id, lit("")))


def search_term(page: Column | str) -> Column:
    """Extract the URL-decoded `q` parameter from /search?q=..., or null for other pages.

    Falls back to the raw value if decoding fails.
    """
    raw_term = nullif(regexp_extract(page, _SEARCH_PAGE_PATTERN, 1), lit(""))
    return coalesce(try_url_decode(raw_term), raw_term)
