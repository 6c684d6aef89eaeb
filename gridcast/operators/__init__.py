"""Reusable DataFrame operators.

Every operator is a function from DataFrames to a DataFrame built from
built-in expressions, so Catalyst can prune, push down and fuse them.
"""
