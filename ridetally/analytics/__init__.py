"""Exact analytics on locations, demand, fares, service levels and operators."""
