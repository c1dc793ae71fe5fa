"""Skew-tolerant joins, windows, rankings and quantiles, even with a third of rows on one key."""
