"""Dashboard datasets, computed solely from the synced warehouse."""

from spotledger.dashboards.revenue import dashboard_revenue_mart
from spotledger.dashboards.sellers import warehouse_seller_report

__all__ = ["dashboard_revenue_mart", "warehouse_seller_report"]
