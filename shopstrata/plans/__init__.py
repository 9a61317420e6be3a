"""Batch jobs that build, update, repair and inspect the warehouse's tables."""
