"""Expose every job and report as a ``(spark, source_dir)`` function that runs on raw sources.

These functions only wire sources to the library. Their inputs are staged once per Spark
application (see ``inputs``); any output is written to a new scratch directory on every call.
"""
