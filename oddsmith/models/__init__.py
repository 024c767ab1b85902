"""Training, tuning, persistence and scoring of boosted-tree models."""
