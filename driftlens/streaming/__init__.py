"""Structured Streaming jobs: per-day profiles, label join and daily AUC."""

from driftlens.streaming.jobs import daily_auc_stream, feature_profile_stream, label_join_stream

__all__ = ["daily_auc_stream", "feature_profile_stream", "label_join_stream"]
