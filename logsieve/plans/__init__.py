"""Jobs: named analyses over a folder of log tables.

Each job takes a SparkSession and the folder that holds the `<table>.parquet`
tables (plus its own parameters) and returns a lazy DataFrame, or runs a write
and returns what it wrote.
"""
