"""Core costing logic: pricing, credit metering, per-query allocation and history enrichment."""
