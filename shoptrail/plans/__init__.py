"""Multi-step jobs that write tables: loads, refreshes and maintenance."""
