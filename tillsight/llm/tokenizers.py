"""Public tokenizer files on the executors: where they lie, how they are loaded, how they spell bytes."""

from __future__ import annotations

import os
from functools import cache

from pyspark import SparkFiles
from pyspark.sql import SparkSession


def share(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name under which ``local_path`` finds it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def local_path(name: str) -> str:
    return SparkFiles.get(name)


def default_path(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def byte_letters() -> str:
    """The character that byte-level vocabularies use for each byte, by byte value.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(spare)) for byte in range(256))


def spelled(text: str) -> str:
    """``text`` as its UTF-8 bytes are written in a byte-level vocabulary."""
    return text.encode("utf-8", "replace").decode("latin-1").translate(byte_letters())
