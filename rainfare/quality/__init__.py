"""Data quality: checks that gate a run, and audits of ingested, dropped and missing records."""
