"""Output sinks for persisting results."""
