"""Registry of named queries. Each takes a session and an input directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spotledger import (
    analytics,
    billing,
    crm,
    dashboards,
    models,
    quality,
    sales,
    streaming,
)
from spotledger.plans.full_sync import (
    crm_full_sync,
    feed_to_basket_run,
    sync_row_accounting,
)
from spotledger.plans.late_lines import late_deal_retry
from spotledger.plans.recovery import sync_restart_recovery
from spotledger.plans.responses import raw_poll_landing, responses_to_basket_run
from spotledger.plans.successive import second_full_sync
from spotledger.sources.inputs import DataDir

_PACKAGES = (crm, billing, sales, analytics, dashboards, quality, models, streaming)

QUERIES: dict[str, Callable[[SparkSession, DataDir], DataFrame]] = {
    "crm_full_sync": crm_full_sync,
    "feed_to_basket_run": feed_to_basket_run,
    "late_deal_retry": late_deal_retry,
    "raw_poll_landing": raw_poll_landing,
    "responses_to_basket_run": responses_to_basket_run,
    "second_full_sync": second_full_sync,
    "sync_row_accounting": sync_row_accounting,
    "sync_restart_recovery": sync_restart_recovery,
    **{
        name: getattr(package, name)
        for package in _PACKAGES
        for name in package.__all__
    },
}
