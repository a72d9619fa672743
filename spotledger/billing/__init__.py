"""Installment sync and repair, revenue allocation and receivables reporting."""

from spotledger.billing.backfill import dues_backfill
from spotledger.billing.basket import (
    basket_rebuild,
    basket_reconciliation,
    basket_revenue_rollup,
    channel_share,
)
from spotledger.billing.dues import dues_sync, keyed_snapshot, stale_dues
from spotledger.billing.duplicates import dues_dedup
from spotledger.billing.enrichment import guarded_join_large_side, guarded_join_modes
from spotledger.billing.overpayment import dues_prune_old, overpaid_deals
from spotledger.billing.receivables import (
    approx_payment_delay_quantiles,
    receivables_aging,
)
from spotledger.billing.repair import dues_repair, dues_repair_impact
from spotledger.billing.retired_ids import legacy_id_migration

__all__ = [
    "approx_payment_delay_quantiles",
    "basket_rebuild",
    "basket_reconciliation",
    "basket_revenue_rollup",
    "channel_share",
    "dues_backfill",
    "dues_dedup",
    "dues_prune_old",
    "dues_repair",
    "dues_repair_impact",
    "dues_sync",
    "guarded_join_large_side",
    "guarded_join_modes",
    "keyed_snapshot",
    "legacy_id_migration",
    "overpaid_deals",
    "receivables_aging",
    "stale_dues",
]
