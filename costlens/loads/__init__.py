"""Jobs that load and maintain the stored enriched table."""
