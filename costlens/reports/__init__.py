"""Cost attribution and usage reports.

Most reports have two functions. One takes DataFrames, so it also runs on the persisted enriched
table. The other reads a directory of input tables and runs costing with only the required columns.
"""
