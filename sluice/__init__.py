"""sluice: configuration-driven feed ingestion on Spark.

Feed files (worksheets, comma-separated text, XML catalogues and fixed-width
ledgers) are parsed by position, validated, stamped with their market and
loaded into document collections. Every step is a DataFrame transformation or
a Column expression, so Catalyst plans it and Spark distributes it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
