"""The channel a file belongs to, from its path."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .tables import channel_of


def channel_column(path: str = "file_path") -> Column:
    """``channel``: dark when the third path segment contains 'dark', else live."""
    return channel_of(F.col(path)).alias("channel")
