"""Data sources and sinks: topics, warehouse tables, exports and scratch storage."""
