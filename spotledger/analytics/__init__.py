"""Reports on clients, sellers and funnels."""

from spotledger.analytics.clients import (
    approx_active_clients,
    client_cohort_retention,
    top_clients_per_channel,
)
from spotledger.analytics.funnel import (
    deal_version_history,
    funnel_month_end_stock,
    funnel_step_durations,
    funnel_win_probability,
)
from spotledger.analytics.sellers import activity_summary, executive_scorecard
from spotledger.analytics.status import (
    client_status_mix,
    client_status_refresh,
    deal_status,
    deal_status_strict,
    organization_status,
)

__all__ = [
    "activity_summary",
    "approx_active_clients",
    "client_cohort_retention",
    "client_status_mix",
    "client_status_refresh",
    "deal_status",
    "deal_status_strict",
    "deal_version_history",
    "executive_scorecard",
    "funnel_month_end_stock",
    "funnel_step_durations",
    "funnel_win_probability",
    "organization_status",
    "top_clients_per_channel",
]
