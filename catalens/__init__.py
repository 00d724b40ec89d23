"""catalens: product-catalogue and customer-review analytics on Spark.

The library loads a product catalogue (products, reviews and "customers also
bought" links) or the raw text of a catalogue dump, and answers questions about
it with Spark DataFrame and SQL plans: a product's most helpful reviews, the
similar products that outsell it, how its ratings move over time, and the best
sellers and best rated products of every group.

Sub-packages:

* ``sources``   - reading the catalogue tables and parsing or rendering dump text
* ``functions`` - column expressions shared by the operators (dates, rank bands)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - ready-to-run jobs over a folder of tables, with their SQL forms
* ``streaming`` - Structured Streaming jobs over arriving reviews and dump files
"""

__version__ = "0.1.0"
