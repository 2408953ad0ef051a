"""Jobs over a folder of race tables.

Each public function takes ``(spark, tables_dir)`` (plus optional settings),
reads the tables it needs and returns a lazy DataFrame.  Module-level
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test-suite runs them in DuckDB and compares.
"""
