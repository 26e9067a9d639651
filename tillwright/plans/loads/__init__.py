"""Idempotent, restartable loads from raw feeds into clean tables."""
