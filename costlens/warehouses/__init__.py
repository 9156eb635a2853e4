"""Warehouse usage, metering and cost optimization reports."""
