"""The seven delivered feeds: their data columns, in delivery order, and keys.

A raw table holds the data columns as text, then the lineage columns
``_source_file`` (delivery file name) and ``_loaded_at`` (load time), then
``_row_hash`` once landed.
"""

from __future__ import annotations

from dataclasses import dataclass


SOURCE_FILE = "_source_file"
LOADED_AT = "_loaded_at"
ROW_HASH = "_row_hash"
LINEAGE = (SOURCE_FILE, LOADED_AT)


@dataclass(frozen=True)
class Feed:
    name: str
    columns: tuple[str, ...]
    key: str

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"


ORDERS = Feed(
    "orders",
    ("order_id", "customer_id", "order_created_at", "order_updated_at", "status",
     "currency", "order_total", "shipping_amount", "discount_amount"),
    "order_id",
)
ORDER_ITEMS = Feed(
    "order_items",
    ("order_item_id", "order_id", "product_sku", "product_name", "quantity",
     "unit_price", "line_discount"),
    "order_item_id",
)
PAYMENTS = Feed(
    "payments",
    ("payment_id", "order_id", "attempt_number", "payment_provider", "payment_method",
     "status", "amount", "currency", "created_at", "processed_at", "failure_reason"),
    "payment_id",
)
REFUNDS = Feed(
    "refunds",
    ("refund_id", "payment_id", "order_id", "refund_amount", "currency", "reason",
     "refunded_at"),
    "refund_id",
)
CUSTOMERS = Feed(
    "customers",
    ("customer_id", "email", "full_name", "country", "created_at", "updated_at",
     "marketing_opt_in"),
    "customer_id",
)
FX_RATES = Feed(
    "fx_rates",
    ("date", "base_currency", "quote_currency", "rate", "source"),
    "date",
)
MARKETING_CLICKS = Feed(
    "marketing_clicks",
    ("click_id", "customer_id", "anonymous_id", "channel", "clicked_at", "campaign",
     "utm_source", "utm_medium"),
    "click_id",
)

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (ORDERS, ORDER_ITEMS, PAYMENTS, REFUNDS, CUSTOMERS, FX_RATES, MARKETING_CLICKS)
}
