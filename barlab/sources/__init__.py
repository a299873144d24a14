"""Data sources and sinks: input tables, the store and published outputs."""
