"""The jobs; each public job is a function of ``(spark, tables_root)`` returning a DataFrame."""
