"""threadlens: a PySpark analytics engine for discussion-site stories and comments.

Topic messages are landed in an append-only Bronze layer, refined into one cleaned
row per item in Silver, enriched with sentiment, entities and keywords, and summed
up in Gold reports, both in batch and over event-time windows. Every operator is a
function from DataFrames to DataFrames, so batch jobs and streams share them.
"""

__version__ = "0.1.0"
