"""feelstream: emotion analytics on comment streams, built on Spark DataFrames, MLlib and
Structured Streaming.

The library trains a TF-IDF + multinomial logistic regression classifier on labelled text,
scores comments read from a message log (as a table or as a stream), joins each comment to its
author's profile and delivers the enriched rows to file tables, JDBC tables or message topics.
Every operator is a DataFrame-to-DataFrame function, so the same code serves batch and streaming.
"""

__all__ = ["session", "schemas"]
