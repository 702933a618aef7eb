"""The jobs.  Builders take DataFrames; job functions take ``(spark, table_dir)``."""
