"""Structured Streaming versions of the incremental jobs.

Sources are folders of Parquet files read with a fixed schema, in any order.
Stateful results are kept in Spark's state store and published as an upsert log:
every micro-batch writes its changed keys into its own ``batch=<id>`` folder
(overwritten on replay, so a restarted batch never duplicates rows), and the current
table is the newest version of each key.  Checkpoints make restarts lose nothing.
"""
