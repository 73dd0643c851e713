"""DataFrame operators: cleaning, checks, queries, text analytics, sampling
and generation.  Each takes and returns DataFrames and never collects."""
