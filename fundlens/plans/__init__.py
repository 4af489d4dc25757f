"""End-to-end jobs.  Each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw feeds as ``<table>.parquet``.
Jobs that write (cleaned layers, reports, the warehouse) put their output in
a fresh folder under the session's shared checkpoint folder unless an
``output_dir`` is passed, and return the written table read back.
"""
