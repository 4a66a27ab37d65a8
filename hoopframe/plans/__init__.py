"""Whole jobs that read landed pages and stored tables and write tables:
the nightly refresh and history backfill, publishing and dumping."""
