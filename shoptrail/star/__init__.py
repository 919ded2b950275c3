"""Cleaning steps and builders that transform events into a star schema."""
