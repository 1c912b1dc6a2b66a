"""Readers and writers for any storage supported by Spark."""
