"""Storage utilities for writing results so that an interrupted job can be safely restarted."""
