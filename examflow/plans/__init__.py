"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the tables stored in
``data_dir`` as ``<name>.parquet`` and returns a DataFrame; jobs that publish
tables write them under a fresh workspace folder and return what they read back.
"""
