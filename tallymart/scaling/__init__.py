"""Joins, rankings and running totals that preserve parallelism under key skew."""
