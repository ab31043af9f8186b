"""Whole jobs over a lake folder: each function takes ``(spark, root, **options)``.

``root`` is the folder holding the lake's Parquet tables; every job reads the
tables it needs from there and returns a DataFrame (sinks write, then return
what they read back).
"""
