"""Reports over requests, messages and stored events. Each takes and returns DataFrames."""
