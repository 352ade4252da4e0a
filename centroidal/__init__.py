"""Distributed k-means clustering of numeric vector tables on Spark.

The package reads point feeds (raw comma-separated text or typed arrays),
validates and parses them, applies vector arithmetic as column expressions,
assigns rows to their nearest centroid, fits k-means with a fixed number of
Lloyd steps or until the loss settles, and writes labelled output.  Many
independent models (one per dataset, run or cluster count) are fitted in a
single pass over the data per step.

Layout:

* ``functions``  - column builders: vector arithmetic, distances, formatting.
* ``sources``    - table loading, text line scans, parsing and text sinks.
* ``operators``  - validation, model lookup, assignment and aggregation.
* ``plans``      - the k-means engine and the jobs and reports built on it.
* ``streaming``  - incremental ingestion and labelling of landing lines.
"""

__version__ = "0.1.0"
