"""Input validation and audits of data that costing and loading omit or double-count."""
