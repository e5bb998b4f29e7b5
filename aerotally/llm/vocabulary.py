"""Byte-level BPE vocabularies from rank files, and encoding text by chunks.

A rank file has one token a line: its bytes in base64, a space and its rank.
The file is read where the job starts and sent to the tasks; it is as large as
the vocabulary, whatever the data.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

# How the vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space beside other white space, where cutting at spaces would change tokens.
_UNEVEN_SPACE = re.compile(r" \s|\s ")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(read_ranks(path))


class ChunkEncoder(dict):
    """Encodes texts word by word, keeping the ids of words seen before.

    A single space between two other characters always begins a new token, so
    the ids of a text are those of its parts between such spaces, in order.
    ``encode`` maps any string to its ids as packed integers.
    """

    LONGEST_KEPT = 48
    MOST_KEPT = 400_000

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(" " + chunk)
        if len(chunk) <= self.LONGEST_KEPT:
            if len(self) >= self.MOST_KEPT:
                self.clear()
            self[chunk] = ids
        return ids

    def text(self, text: str) -> bytes:
        if _UNEVEN_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))
