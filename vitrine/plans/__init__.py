"""End-to-end jobs.  Each takes ``(spark, folder)``, where ``folder`` holds the
catalogue tables as ``<name>.parquet``, and returns a DataFrame."""
