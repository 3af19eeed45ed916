"""Data sources and sinks: input files, the weather archive, the store and published tables."""
