"""End-to-end jobs: read the stored tables under a folder, run the operators.

Each job takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, and returns a DataFrame.
"""
