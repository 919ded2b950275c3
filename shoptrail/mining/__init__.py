"""Clickstream pattern mining: market baskets, sequential patterns and graph analysis."""
