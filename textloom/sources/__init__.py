"""Readers that turn stored inputs into the DataFrames the operators take."""
