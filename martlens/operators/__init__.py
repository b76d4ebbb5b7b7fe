"""DataFrame-to-DataFrame operators: cleaning, rollups, the master table and reports."""
