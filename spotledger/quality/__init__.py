"""Data quality audits for incoming data, pending sync changes and stored tables."""

from spotledger.quality.changes import (
    deal_change_set,
    dues_changed_cells,
    sync_run_metrics,
)
from spotledger.quality.duplicates import organization_duplicate_groups
from spotledger.quality.feeds import (
    daily_poll_coverage,
    feed_quality_report,
    feed_time_parse,
    incremental_window,
)
from spotledger.quality.integrity import orphan_references
from spotledger.quality.losses import api_line_outcomes, deal_overrides
from spotledger.quality.raw_lines import (
    activity_date_validation,
    ndjson_line_audit,
    ndjson_schema_drift,
    step_log_number_guard,
)

__all__ = [
    "activity_date_validation",
    "api_line_outcomes",
    "daily_poll_coverage",
    "deal_change_set",
    "deal_overrides",
    "dues_changed_cells",
    "feed_quality_report",
    "feed_time_parse",
    "incremental_window",
    "ndjson_line_audit",
    "ndjson_schema_drift",
    "organization_duplicate_groups",
    "orphan_references",
    "step_log_number_guard",
    "sync_run_metrics",
]
