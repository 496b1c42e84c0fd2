"""Data sources and sinks: raw tables, landed files, API responses and warehouse tables."""
