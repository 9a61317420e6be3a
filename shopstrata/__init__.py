"""Bronze, silver and gold tables for a web shop's click and order events, on Spark."""
