"""Data sources and sinks: CSV deliveries, ORC stores and catalog tables."""
