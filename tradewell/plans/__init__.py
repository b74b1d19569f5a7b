"""Table jobs.  Each public job takes ``(spark, src_dir, ...)`` and returns a DataFrame;
the ``*_from`` functions hold the logic over DataFrames for reuse and testing."""
