"""Small checkouts made up for the tests."""

import datetime


def sources_df(spark, files):
    """A source table from {path: bytes or None}."""
    rows = [(p, None if c is None else bytearray(c), datetime.datetime(2024, 1, 1)) for p, c in files.items()]
    return spark.createDataFrame(rows, "file_path string, content binary, last_modified timestamp")
