"""I/O for source tables, staging files, stored tables, databases and HTTP."""
