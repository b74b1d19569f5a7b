"""tradewell: warehouse jobs for a cross-border shop, written as Spark DataFrame plans.

The package turns raw replicas of order, parcel, payment, user, tracking and app-event
tables into dimensions, facts, reporting marts and data-quality profiles.

Layout:
    sources/    reading raw tables and partitions, writing partitions and files
    functions/  column expressions (text cleaning, masking, times, money, IPs, codes)
    operators/  reusable DataFrame operators (newest version, snapshot merge,
                fee allocation, sequencing, skew-aware joins, profiling, ...)
    plans/      the table jobs, one function per output, built from the operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
