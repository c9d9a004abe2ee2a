"""The named jobs. Each job function takes ``(spark, folder)``, where
``folder`` holds the raw tables as ``<name>.parquet``, and returns a
DataFrame with the job's documented columns."""
