"""agora: a PySpark warehouse and analytics library for online-marketplace exports.

The library loads the nine marketplace exports (orders, items, payments, reviews,
customers, products, sellers, zip-code geolocation and category translations),
cleans them into a star schema, scores customers, products and sellers, answers
KPI, trend and top-N questions, and runs data-quality checks and profiles.

Everything is a function from DataFrames to DataFrames, so Catalyst sees one
logical plan per report and prunes columns, pushes filters into the Parquet
scans and picks join strategies itself.

Layout:

- ``agora.sources``: declared schemas, readers, raw ingest (batch and incremental)
- ``agora.functions``: column expressions for the business rules
- ``agora.operators``: reusable distributed operators (exact n-tiles, latest row
  per key, sketches, similarity joins, graph components, sessions)
- ``agora.plans``: the warehouse models, reports, profiles, quality checks and
  predictive models
- ``agora.streaming``: Structured Streaming jobs over arriving export files
- ``agora.jobs``: one ``(spark, data_dir)`` entry point per named query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
