"""Structured Streaming jobs that update tables incrementally between full runs."""

from spotledger.streaming.basket import stream_basket_refresh
from spotledger.streaming.deals import stream_deal_upsert
from spotledger.streaming.monitor import stream_change_windows
from spotledger.streaming.organizations import stream_organization_status
from spotledger.streaming.sales import stream_sales_changes
from spotledger.streaming.step_log import stream_step_log_append

__all__ = [
    "stream_basket_refresh",
    "stream_change_windows",
    "stream_deal_upsert",
    "stream_organization_status",
    "stream_sales_changes",
    "stream_step_log_append",
]
