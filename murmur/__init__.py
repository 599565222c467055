"""murmur: team-chat workspace analytics on Apache Spark.

The package turns a chat workspace export (daily message files and a member
list) into clean, partitioned tables and answers questions about them:
activity over time, member time zones, popular emoji, discussed terms and
who interacts with whom.  Every operator is a DataFrame -> DataFrame (or
Column -> Column) function built from Spark's own expressions, so Catalyst
plans the work and the same code runs on a laptop or a cluster.

Sub-packages:

* ``functions``  - column expressions (time parsing, text cleaning, tokens)
* ``sources``    - readers and writers (JSON exports, Parquet tables, lake zones)
* ``operators``  - DataFrame transformations (messages, reactions, users,
  activity, threads, networks, terms, quality checks)
* ``plans``      - composite jobs and reports over a folder of tables
* ``streaming``  - Structured Streaming ingestion and running totals
"""

__version__ = "0.1.0"
