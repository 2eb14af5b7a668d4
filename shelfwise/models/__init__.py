"""Deterministic models trained on the feed using DataFrame aggregations."""
