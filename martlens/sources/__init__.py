"""Readers and writers: raw inputs, the versioned table store, CSV and rate pages."""
