"""Models trained on query history and metering data, without sampling."""
