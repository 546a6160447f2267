"""sluice: ingestion and snapshot jobs expressed as Spark DataFrame plans.

The package turns the work of hourly ETL jobs -- paged extraction, HTTP
enrichment, duplicate-safe aggregation, idempotent publication and
interval-based incremental processing -- into ordinary DataFrame
transformations that leave planning and execution to Spark.

Layout:
    sources/    readers for tables, CSV, JSON parts, listings, JDBC and REST
    sinks/      snapshot, versioned-table, CSV/JSON and JDBC writers
    operators/  relational building blocks: dedupe, paging, intervals, HTTP
    functions/  Column expressions: time labels, JSON, keys and URLs, folding
    plans/      the end-to-end jobs for movies, matches, fires, weather, ...
    streaming/  Structured Streaming forms of the interval and upsert jobs
"""

__version__ = "0.1.0"
