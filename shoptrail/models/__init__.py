"""Predictive models trained on the clickstream, each with evaluation metrics."""
