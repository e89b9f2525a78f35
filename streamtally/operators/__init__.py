"""Job logic as functions from DataFrames to DataFrames, for tables and, where noted, streams."""
