"""tidemark: turn timestamped tables into ordered, resumable streams of JSON messages on Spark.

A source table is read in time windows on a fixed grid (tumbling, sliding or gapped), a set delay
behind the clock. Each (row, window) pair becomes one JSON message with a dense offset per table
and consumer group. Progress is kept in a ledger (one record per window) and a commit log, so a
later run resumes where the last one stopped and any recorded range can be replayed.

All work is expressed with DataFrames; table rows never pass through the Spark driver.
"""

from tidemark.functions.grid import WindowGrid, parse_duration

__all__ = ["WindowGrid", "parse_duration"]
