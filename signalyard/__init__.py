"""signalyard: Spark jobs for tagged Q&A posts, code-hosting activity feeds and device health streams.

The package is a set of functions over DataFrames and Columns:

* ``functions``  column expressions (XML attributes, tag lists, JSON type checks, emotion lexicons)
* ``operators``  DataFrame -> DataFrame transforms that work on tables and, where Spark allows, streams
* ``sources``    readers and writers: project tables, topic archives, Avro archives, keyed sinks
* ``streaming``  checkpointed Structured Streaming jobs built from the same transforms
* ``plans``      named queries that read a folder of tables and return a result DataFrame
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
