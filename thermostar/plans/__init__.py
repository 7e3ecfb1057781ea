"""Composite jobs: the full load, the load from long rows and the refresh."""
