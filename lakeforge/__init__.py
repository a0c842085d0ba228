"""lakeforge: reusable Spark jobs that turn raw feeds, extracts and event streams
into analysis-ready tables.

The package is organised by what the code does:

* ``sources``   - readers for tables, CSV, ragged text, landing folders, JDBC and paged feeds
* ``functions`` - column expressions (text, dates, JSON) that stay inside Spark's codegen
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, joins, dimensions,
  ranking, profiling, quality checks, type-2 history, text similarity, table maintenance)
* ``plans``     - end-to-end jobs composed from the operators, one module per subject area
* ``streaming`` - Structured Streaming jobs over message topics and file drops
"""

__version__ = "0.1.0"
