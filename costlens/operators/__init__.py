"""Generic DataFrame operators with no billing-specific logic.

All of them tolerate data skew, where a single key accounts for a large share of the rows.
"""
