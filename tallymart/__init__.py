"""Sales KPI marts built from raw invoice lines with Spark."""

__version__ = "0.1.0"
