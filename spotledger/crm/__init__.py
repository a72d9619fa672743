"""Sync deals, organizations, proposals, activities, users and dimension tables from the CRM."""

from spotledger.crm.activities import activity_sync, activity_type_dim
from spotledger.crm.deals import deal_feed_flatten, deal_product_lines, deal_sync
from spotledger.crm.dimensions import (
    channel_dim,
    deal_dimensions,
    funnel_step_dim,
    media_dimensions,
    portfolio_dim,
    segment_dim,
)
from spotledger.crm.organizations import organization_contacts, organization_sync
from spotledger.crm.proposals import proposal_item_sync, proposal_sync
from spotledger.crm.step_log import step_log_append
from spotledger.crm.users import sheet_user_insert, user_sync

__all__ = [
    "activity_sync",
    "activity_type_dim",
    "channel_dim",
    "deal_dimensions",
    "deal_feed_flatten",
    "deal_product_lines",
    "deal_sync",
    "funnel_step_dim",
    "media_dimensions",
    "organization_contacts",
    "organization_sync",
    "portfolio_dim",
    "proposal_item_sync",
    "proposal_sync",
    "segment_dim",
    "sheet_user_insert",
    "step_log_append",
    "user_sync",
]
