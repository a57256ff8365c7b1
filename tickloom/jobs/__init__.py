"""Batch jobs that create, load, backfill and publish stored tables."""
