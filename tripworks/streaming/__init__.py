"""Continuous versions of the gold layer and of running report totals."""
