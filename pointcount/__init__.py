"""pointcount: Spark-native analytics for bird point-count field surveys.

The package turns raw survey workbook rows (one row per detected bird, every value
still text as typed) into a typed clean detection table, loads a star schema with
integrity checks, and computes diversity, temporal, weather, spatial and
conservation analyses as DataFrame operators.

Layout:

* ``functions``  column expressions (parsing, vocabularies, rounding, statistics)
* ``sources``    readers and writers (survey tables, CSV, catalog tables, workbooks)
* ``operators``  DataFrame -> DataFrame operators
* ``plans``      one function per named query, taking ``(spark, data_dir)``
* ``streaming``  incremental ingestion of newly landed detection rows
"""

__version__ = "0.1.0"
