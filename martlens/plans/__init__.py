"""Multi-step batch plans: ingest, transform, full runs, report bundles, refreshes."""
