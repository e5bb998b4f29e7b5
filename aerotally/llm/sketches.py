"""Document fingerprints that estimate how much of one text is in another.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so its size follows the text.  Two fingerprints can be merged by joining
them, and a short text can be found inside a very long one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerotally.llm.shingles import WordHasher, shingle_set, text_bytes

# One shingle in so many is kept.
SCALE = 4
WORDS = 5


def fingerprint(shingles: np.ndarray) -> str:
    """The kept hashes in ascending order, eight characters each, with commas.

    A text none of whose hashes is low enough keeps its lowest.
    """
    kept = shingles[: max(1, int(np.searchsorted(shingles, np.uint64(2**64 // SCALE))))]
    packed = base64.urlsafe_b64encode((kept >> np.uint64(16)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes())
    text = packed.decode()
    return ",".join(text[k : k + 8] for k in range(0, len(text), 8))


class Fingerprinter:
    """Fingerprints of texts given as UTF-8 bytes."""

    def __init__(self) -> None:
        self._hasher = WordHasher()

    def __call__(self, text: bytes | np.ndarray) -> str:
        raw = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text
        return fingerprint(shingle_set(self._hasher(raw), WORDS))


def with_fingerprints(rows: DataFrame, texts: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and, for each column of ``texts``, its fingerprint
    under the name ``<column>_fingerprint``.  Null and wordless texts have an
    empty fingerprint."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Fingerprinter()
        for batch in batches:
            columns = [batch.column(name) for name in keep]
            for name in texts:
                prints = [of(raw) for raw in text_bytes(batch.column(name))]
                columns.append(pa.array(prints, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*keep, *(f"{name}_fingerprint" for name in texts)])

    added = [StructField(f"{name}_fingerprint", StringType()) for name in texts]
    schema = StructType([*rows.select(*keep).schema, *added])
    return rows.select(*keep, *(name for name in texts if name not in keep)).mapInArrow(sketch, schema)


def likeness(a: str, b: str) -> Column:
    """Share of the smaller fingerprint that the other one holds, 0 to 1.

    Equal fingerprints are 1; an empty one is unlike any other.
    """
    one, other = F.split(a, ","), F.split(b, ",")
    shared = F.size(F.array_intersect(one, other)) / F.least(F.size(one), F.size(other))
    return F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(shared)
