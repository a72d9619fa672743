"""Scoring, suggestion, segmentation and forecasting models trained on the stored tables."""

from spotledger.models.channel_suggestions import dues_channel_prediction
from spotledger.models.forecast import revenue_forecast
from spotledger.models.segmentation import client_segments
from spotledger.models.win_scores import deal_win_scores

__all__ = [
    "client_segments",
    "deal_win_scores",
    "dues_channel_prediction",
    "revenue_forecast",
]
