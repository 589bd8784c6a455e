"""Transformations from DataFrames to DataFrames or fitted parameters, with no direct file I/O."""
