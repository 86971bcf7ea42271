"""Order-retention analytics on Spark.

The package turns a storefront's line-item order export into an order-grain
star schema, cohort and KPI tables, data-quality checks, RFM customer
segments and a repeat-purchase model.  Every operator takes DataFrames and
returns a DataFrame; the heavy lifting is Spark SQL and Spark ML.

Layout:
    sources/    typed readers for the export and the report tables
    functions/  Column expressions (parsing, geography, product rules)
    operators/  reusable distributed building blocks (numbering, ratios,
                evaluation metrics, stratified splits, silhouette)
    plans/      the tables and views themselves
    streaming/  incremental ingest of export files with Structured Streaming
    queries     one function per named query, taking (spark, base_dir)
"""

__version__ = "0.1.0"
