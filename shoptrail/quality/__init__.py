"""Data quality rules for events, table constraints, and audits of both."""
