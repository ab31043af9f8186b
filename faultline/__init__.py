"""faultline: a Spark-native lakehouse toolkit for one-file-per-error JSON exports.

The package turns raw error documents (one JSON object per exported file) into
staged, curated and reported tables, and lands REST entity collections into a
bronze zone.  Everything runs as DataFrame / Spark SQL / Structured Streaming
jobs; see README.md for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
