"""Review-trust analytics on Spark.

Decode review messages, label each review with a language, a sentiment and a
troll flag, extract reviews from stored web pages, and aggregate the result to
find review-bombing days and the words and accounts behind them.  Every job is
a ``DataFrame -> DataFrame`` transformation, so the same code runs on batch
tables and on Structured Streaming micro-batches.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
