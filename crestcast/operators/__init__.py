"""DataFrame transformations.

Windows partitioned by ticker only run on data already reduced to one row per day, so partition
size is bounded by the date range, regardless of a ticker's headline count or duplicate price rows.
"""
