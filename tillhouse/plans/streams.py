"""Registry of streaming jobs, keyed by name."""

from tillhouse.streaming import alerts, dashboards, loads, returns, sessions
from tillhouse.streaming.replay import StreamJob

STREAMS: dict[str, StreamJob] = {
    "order_validation": loads.validate_orders,
    "order_fact_merge": loads.merge_orders,
    "customer_upsert": loads.upsert_customers,
    "product_history": loads.extend_product_history,
    "hourly_revenue": dashboards.track_hourly_revenue,
    "trending_products": dashboards.track_trending_products,
    "customer_sessions": sessions.track_customer_sessions,
    "quick_returns": returns.track_quick_returns,
    "invoice_conflicts": alerts.alert_on_invoice_conflicts,
    "price_drops": alerts.alert_on_price_drops,
}
