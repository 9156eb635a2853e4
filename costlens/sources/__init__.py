"""Schemas, locations and validation for the input tables."""
