"""Streaming jobs that incrementally update tables from transactions, archives and text files.

The ``start_*`` functions take a streaming DataFrame and an output folder, and return the running query.
Restarting with the same folder resumes from the checkpoint. All jobs accept arbitrarily late data,
so there are no watermarks. The ``stream_*`` jobs process all available data from an ``inbox`` of
Parquet files or, if none is given, from a replay of the stored input table.
"""
