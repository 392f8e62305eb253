"""Jobs: operators wired to a folder of stored tables.

Every function in ``jobs`` takes a SparkSession and the folder holding the
tables (``<root>/<table>.parquet``) and returns the job's result as a
DataFrame; ``runs`` holds the variants that also write to the tables.
"""
