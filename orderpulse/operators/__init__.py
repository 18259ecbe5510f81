"""DataFrame operators of the alert pipeline.  Each takes and returns DataFrames."""
