"""Data quality reports on the raw snapshots and the effects of the cleaning steps."""
