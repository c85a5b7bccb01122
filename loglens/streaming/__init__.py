"""Structured Streaming versions of the continuous jobs.

Sources read topic messages or newly arriving files; jobs either keep their
state in Spark's state store (streaming aggregations, the file sink) or, when a
batch's output must filter the next batch, in versioned tables written under
the batch id (``store``), so a retried batch never counts twice.
"""
