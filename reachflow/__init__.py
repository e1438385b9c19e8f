"""reachflow: brand reach, trends, follow graph and home feeds for a photo-sharing
network, computed with Spark DataFrames over an event log and a live message stream.

Layout:

- ``functions``: column expressions (event time, ticks, windows, rates, text).
- ``sources``: reading tables, parsing raw messages, the dated archive, publishing
  messages, SQL-database lookups and keyed/versioned table stores.
- ``operators``: DataFrame -> DataFrame building blocks (extraction, graph, reach,
  trends, timelines, reports, keyed-state merges).
- ``plans``: whole jobs that read the stored tables and return a result DataFrame.
- ``streaming``: Structured Streaming jobs over the live message stream.
"""

from reachflow.settings import SLIDE_SECONDS, TICK_SECONDS, WINDOW_SECONDS

__all__ = ["TICK_SECONDS", "WINDOW_SECONDS", "SLIDE_SECONDS"]
