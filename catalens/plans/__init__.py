"""Ready-to-run jobs over a folder of catalogue tables.

Every function here takes a Spark session and the folder holding
``products.parquet``, ``reviews.parquet``, ``similar_edges.parquet`` and
``meta_lines.parquet``, plus the question's parameters, and returns a lazy
DataFrame. Where a result can be stated in plain SQL, the module also carries
that statement as a constant (``*_SQL``), written for DuckDB over views named
after the tables; the test suite runs both and compares them.
"""
