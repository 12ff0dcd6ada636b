"""layerhouse: layered subscriber-data warehouse jobs on Spark.

Raw, string-typed feeds (billing, support issues, payments, network traffic)
become typed, year-partitioned tables, a Data Vault (hubs, links, satellites)
and marts. Every job is a DataFrame / Spark SQL plan; nothing passes whole
through the driver.

Sub-packages:

- ``functions``: column expressions for the typing rules and vault hashes.
- ``sources``: feed readers and path-based warehouse tables.
- ``operators``: reusable DataFrame operators (latest per key, type-2
  versions, sessions, as-of join, connected components, near duplicates).
- ``plans``: the jobs themselves (lake, vault, mart, metadata-driven layers,
  data quality and analytics).
- ``streaming``: Structured Streaming ingest and marts.
"""

__version__ = "0.1.0"
