"""End-to-end plans: cohort, reconciliation, indicators and backfill jobs."""
