"""kestrel: news-feed analytics on Spark DataFrames, Spark SQL and Structured Streaming.

The package turns raw exports of a news-feed product (articles, an action-message
log, a text-line feed, a people graph, a profile store and per-user flag tables)
into reports: a daily label report with impression statistics and co-occurring
labels, event-time window counts, graph analytics (components, shortest paths,
degrees), time-sliced scans of a paged store, and bit-mask folds.

Sub-packages:

* ``sources``   - table readers with declared schemas, stream sources, the paged store source
* ``functions`` - column expressions (label parsing, category mapping, bit masks, text)
* ``operators`` - DataFrame-to-DataFrame operators (relational helpers, top-k, graph)
* ``plans``     - end-to-end batch jobs that read tables and return result DataFrames
* ``streaming`` - Structured Streaming jobs and their sinks
* ``sinks``     - batch sinks and catalog helpers
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
