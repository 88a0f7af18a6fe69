"""Operators that take and return DataFrames and write only temporary data."""
