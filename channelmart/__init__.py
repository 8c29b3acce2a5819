"""channelmart: a Spark-native warehouse for posts from public messaging channels.

The package lands exported channel messages in a partitioned JSON lake, loads them
into a raw table with key checks, builds a star schema (staged messages, channel and
date dimensions, message fact), labels attached images with a pluggable object
detector and serves reports on product mentions, visual content and posting trends.

Layout:

- ``functions``: column expressions (names, keywords, calendars, media, lake JSON).
- ``sources``: table readers, the JSON lake, JDBC.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: runnable jobs and reports, each a function of ``(spark, tables_dir)``.
- ``streaming``: incremental Structured Streaming loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
