"""Composed jobs: incremental ingest, catalogue audits and repairs, corpus profiles."""
