"""Readers and writers for stored tables, landing-zone downloads and their formats, CSV files and snapshots."""
