"""Cleaning, mirroring and reporting for the manually maintained sheet of sales and targets."""

from spotledger.sales.mirror import sales_mirror_deletes, sales_mirror_sync
from spotledger.sales.relabel import sales_executive_relabel, sales_platform_relabel
from spotledger.sales.reports import (
    sales_target_attainment,
    sales_unmatched_labels,
    sheet_vs_dues,
)
from spotledger.sales.sheet import sales_exclusions, sales_sheet_load

__all__ = [
    "sales_exclusions",
    "sales_executive_relabel",
    "sales_mirror_deletes",
    "sales_mirror_sync",
    "sales_platform_relabel",
    "sales_sheet_load",
    "sales_target_attainment",
    "sales_unmatched_labels",
    "sheet_vs_dues",
]
