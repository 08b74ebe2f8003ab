"""Lap-by-lap analytics for ice races on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources`` readers
and table storage. ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

__version__ = "0.1.0"
