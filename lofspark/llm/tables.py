"""Readers for the corpus tables of a folder, and shared text expressions."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.session import checkpoint_root

# A word is a run of characters other than the ASCII white space \x20 and \x09-\x0D.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``labels``, ``pages``, ``embeddings``) of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(key: Column, parts: int) -> Column:
    """Fold number of a row: crc32 of its key as text, modulo ``parts``."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(parts)


def saved(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once to a new folder beside the session's checkpoints, and read from there.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = f"{checkpoint_root(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
