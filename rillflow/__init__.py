"""rillflow: stream ingestion and change data capture on Spark DataFrames.

The library turns raw topic records (Kafka's record shape) into typed rows,
counts them in event-time and processing-time windows, folds change-event
streams into keyed tables, and keeps files, lake tables, JDBC databases and
Doris tables up to date.  Every transform is a ``DataFrame -> DataFrame``
function that works the same on a batch backfill and on a live stream.
"""

__version__ = "0.1.0"
