"""reelstat: weekend box-office analytics on Spark.

The library turns raw weekly chart rows, scraped film-detail records and stored web
pages into two typed tables (``chart`` and ``releases``) and answers the rankings,
profiles, searches and breakdowns of a box-office site over them, as lazy DataFrame
plans that Catalyst optimises and that scale with the data.

Layout:

* ``functions``  - column expressions (money, counts, runtimes, image links, formats)
* ``operators``  - reusable DataFrame steps (cleaning, dedup, yearly revenue, credits,
  distributed positions)
* ``sources``    - reading the raw tables, the chart/releases store, snapshots
* ``plans``      - the analytical queries, each a function of DataFrames
* ``streaming``  - Structured Streaming ingest and refresh jobs
* ``jobs``       - one callable per query taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
