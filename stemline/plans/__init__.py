"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Jobs that write (landing, upserts, saved models, streams) put their output
in a new folder under the session's ``spark.checkpoint.dir`` and return the
rows read back from it.
"""
