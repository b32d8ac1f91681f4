"""Lease lifecycle and revenue analytics on Spark."""
