"""tally: batch and streaming reports on Spark DataFrames.

The package turns raw course catalogs, date dimensions, click streams,
text streams and landing folders into typed tables and reports. Every job
is a chain of DataFrame operations, so Catalyst plans it and the same code
runs on a laptop or a cluster.

Subpackages:

* ``functions`` - column expressions (splitting, tokenizing, JSON, calendar).
* ``sources``   - readers for files, text, CSV, Parquet, JSON, JDBC and tables.
* ``sinks``     - writers for Parquet, text, CSV, JSON, JDBC and catalog tables.
* ``operators`` - relational building blocks (groupings, joins, windows).
* ``streaming`` - Structured Streaming jobs over topic records and text lines.
* ``plans``     - end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
