"""Incremental maintenance of stored tables for new or reissued months and zone changes."""
