"""Vehicle registration and financing analytics on Spark.

Subpackages:

* ``sources``   -- table loaders, workbook and CSV readers, table and bundle sinks
* ``functions`` -- column expressions for the business rules (tax id parsing,
  dates from parts, brand aliases, flags, whitespace stripping)
* ``operators`` -- reusable DataFrame operators (keep-first dedup, null-safe
  lookups, lender routing, grouped counts, connected components)
* ``plans``     -- the reports, audits and analytics built from those pieces
* ``streaming`` -- incremental landing and stateful counts over arriving sheets
"""

__all__ = ["session"]
