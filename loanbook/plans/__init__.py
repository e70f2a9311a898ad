"""Runnable jobs: each takes ``(spark, path)``, reads the extracts under ``path``
and returns the job's result as a DataFrame."""
