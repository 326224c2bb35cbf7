"""auditlens: audit and access analytics for shared, multi-tenant teaching databases on Spark.

The library keeps a registry of users, teams and memberships, ingests server logs and
schema-change events in batch or as a stream, and reports activity, ownership and access.
Every job is a function from DataFrames to DataFrames; Spark plans and runs the work.
"""

__version__ = "0.1.0"
