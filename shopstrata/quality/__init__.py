"""Data tests, audits and monitors for topics and tables."""
