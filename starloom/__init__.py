"""starloom: star-schema building and reporting on Spark, with road-safety analytics.

The package turns raw road-fatality extracts into a keyed star schema (dimensions with
deterministic surrogate keys and a fatality fact table), checks its keys, and answers
reports over it. Every job is a DataFrame plan: sources are read with explicit schemas,
small dimensions are broadcast only after their size is checked, and large tables are
only ever joined, aggregated or numbered with partitioned operators.
"""

__version__ = "0.1.0"
