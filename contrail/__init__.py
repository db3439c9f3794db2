"""contrail: airline operations and customer-feedback analytics on Spark.

The package turns raw flight, weather, forum and review data into
harmonised tables, carrier reports, disruption models and scored text.
Every job is a DataFrame plan: operators take and return DataFrames,
sources read and write tables with declared schemas, and plans wire the
operators into end-to-end jobs that take input and output paths.
"""

__all__ = ["session"]
