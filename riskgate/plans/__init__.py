"""End-to-end jobs over the raw tables.

Each job takes the SparkSession and the folder holding the raw tables and
returns its result DataFrame; ``write_*`` variants also persist their tables.
"""
