"""Reusable table operators: ranking, blocked ordered scans, lookups and once-pairing."""
