"""Readers and writers. Paths may refer to any Hadoop-compatible file system."""
