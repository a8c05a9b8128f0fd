"""inkstone: glyph-image classification data work on Spark.

Labelled image folders and JSON sample feeds are ingested, preprocessed, scored, trained on and measured as
Spark DataFrame jobs, in batch or through Structured Streaming.
"""

__version__ = "0.1.0"
