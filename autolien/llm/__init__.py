"""Operators for preparing text corpora: quality rules, fingerprints, token
counts, toxicity, licences, near duplicates, language models, secrets,
packing and encoding.  Nothing else in the library depends on this package."""
