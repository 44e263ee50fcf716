"""Data sources and sinks. Paths may be on any Hadoop-compatible file system."""
