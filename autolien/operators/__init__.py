"""Reusable DataFrame operators: keep-first dedup, null-safe lookups with a
size-checked broadcast, lender routing, counts and graph
components."""
