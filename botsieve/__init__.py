"""botsieve: crawler detection over web access logs on Apache Spark.

The package turns raw access-log lines into cleaned, masked and labeled
request records, extracts search and booking details from their payloads,
computes sliding-window behavior features per client, scores them against
weighted rule flows and maintains an expiring blacklist, in batch and as
Structured Streaming jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
