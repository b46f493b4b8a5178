"""Data contracts, profiles and audits. Every check is a Spark job that returns its results as a DataFrame."""
