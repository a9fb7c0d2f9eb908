"""Ready-made jobs over a folder of tables: one function per report.

Every job takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
and returns a DataFrame. Jobs whose result is a durable table also write it
(below the session's checkpoint folder unless ``out`` is given) and return the
written table.
"""
