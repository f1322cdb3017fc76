"""laborstat: labour-force survey analytics on Spark DataFrames.

Operators (`laborstat.operators`) take and return DataFrames and work on any
schema; analyses (`laborstat.plans`) compose them into the survey's reports;
`laborstat.queries` runs each analysis over a folder of Parquet tables.
"""

__version__ = "0.1.0"
