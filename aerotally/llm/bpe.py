"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes exactly when every two
neighbouring tokens are the encoding of their joined bytes.  Reading bytes
from the left, the transducer therefore keeps, for every place where a token
may still begin, the token before that place and the bytes read since.  What
all of these share of their output is certain and is emitted, so the lookahead
never exceeds the longest token.  States are numbered when first met and each
step is computed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from aerotally.llm.vocabulary import SPLIT_PATTERN, ChunkEncoder, share_ranks

# Rows of one output batch, to keep long texts from piling up.
BATCH_ROWS = 256


class Transducer:
    MOST_STATES = 200_000

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((b"", None, ()),)
        self.states = [start]
        self.number = {start: 0}
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made ``token``; none for a single byte."""
        if token not in self.halves:
            whole = self.bytes_of[token]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                # The neighbours of lowest rank merge, the first of equals.
                joined = [self.ranks.get(a + b, len(self.ranks) * 2) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE of the joined bytes gives these two tokens again.

        Merges are taken back from the latest on.  The parts that then meet at
        the border must not have a merge of their own that comes before those
        in which they grew.
        """
        left_grows = right_grows = len(self.ranks) * 2
        while True:
            joined = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if joined is not None and joined < left_grows and joined <= right_grows:
                return False
            halves = (self._halves(left), self._halves(right))
            if halves[0] and (left > right or not halves[1]):
                left, left_grows = halves[0][1], left
            elif halves[1]:
                right, right_grows = halves[1][0], right
            else:
                return True

    def _fits(self, before: int | None, token: int) -> bool:
        if before is None:
            return True
        key = (before, token)
        if key not in self.fitting:
            if len(self.fitting) >= 4 * self.MOST_STATES:
                self.fitting.clear()
            self.fitting[key] = self._stay_apart(before, token)
        return self.fitting[key]

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        open_, here, next_byte = [], None, bytes((byte,))
        for read, before, output in self.states[state]:
            read += next_byte
            token = self.ranks.get(read)
            if here is None and token is not None and self._fits(before, token):
                here = (b"", token, (*output, token))
            if read in self.beginnings:
                open_.append((read, before, output))
        open_.append(here)
        outputs = [item[2] for item in open_]
        low, high = min(outputs), max(outputs)
        sure = next((k for k, pair in enumerate(zip(low, high)) if pair[0] != pair[1]), min(len(low), len(high)))
        follower = tuple((read, before, output[sure:]) for read, before, output in open_)
        if follower not in self.number:
            self.number[follower] = len(self.states)
            self.states.append(follower)
            self.steps.append({})
        self.steps[state][byte] = step = (self.number[follower], low[:sure])
        return step

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > self.MOST_STATES:
            self._reset()
        ids: list[int] = []
        state, steps = 0, self.steps
        for byte in piece:
            step = steps[state].get(byte) or self._step(state, byte)
            state = step[0]
            if step[1]:
                ids += step[1]
        return ids + list(self.states[state][-1][2])


class StreamDecoder:
    """Text from token ids that arrive in parts.

    A character may be spread over tokens; its bytes are held until the last
    one has come.  Bytes that are not UTF-8 become the replacement character.
    """

    def __init__(self, bytes_of: dict[int, bytes]) -> None:
        self.bytes_of = bytes_of
        self.held = b""

    @staticmethod
    def _open_bytes(data: bytes) -> int:
        """How many bytes at the end begin a character without ending it."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return back if back < needed else 0
            if byte < 0x80:
                return 0
        return 0

    def feed(self, ids: Iterable[int]) -> str:
        data = self.held + b"".join(map(self.bytes_of.__getitem__, ids))
        cut = len(data) - self._open_bytes(data)
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


_kept: list[tuple[dict[bytes, int], ChunkEncoder]] = []


def text_encoder(ranks: dict[bytes, int]) -> ChunkEncoder:
    """The encoder of this process for ``ranks``.

    It knows more states and words after every text, so the tasks that follow
    each other in one Python worker share it.
    """
    if not _kept or _kept[0][0] != ranks:
        transducer, pattern = Transducer(ranks), regex.compile(SPLIT_PATTERN)

        def pack(text: str) -> bytes:
            ids: list[int] = []
            for piece in pattern.findall(text):
                ids += transducer.encode(piece.encode())
            return np.array(ids, dtype="<u4").tobytes()

        _kept[:] = [(ranks, ChunkEncoder(pack))]
    return _kept[0][1]


Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _encoding(shared: Broadcast) -> Batches:
    """Batches of ``doc_id`` and ``text`` to batches of ``doc_id`` and ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                ids = [encoder.text(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encode


def _decoding(shared: Broadcast) -> Batches:
    """Adds ``text`` to batches of ``doc_id`` and ``ids``."""
    # Ids decoded at once.
    step = 1 << 16

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamDecoder({rank: token for token, rank in shared.value.items()})
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                texts = []
                for packed in part.column("ids").to_pylist():
                    ids = np.frombuffer(packed or b"", dtype="<u4")
                    pieces = [decoder.feed(ids[k : k + step].tolist()) for k in range(0, len(ids), step)]
                    texts.append("".join(pieces) + decoder.close())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return decode


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text as unsigned little-endian
    32-bit integers; a null or empty text has none.  Every row is kept, null or
    repeated ids too; other columns are ignored."""
    encode = _encoding(share_ranks(docs.sparkSession, rank_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to the rows of :func:`encode_texts`."""
    decode = _decoding(share_ranks(encoded.sparkSession, rank_file))
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, text string")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """The rows of :func:`decode_ids` over :func:`encode_texts`, with both steps
    in one Python worker, so that a task needs the memory of one."""
    shared = share_ranks(docs.sparkSession, rank_file)
    encode, decode = _encoding(shared), _decoding(shared)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decode(encode(batches)), f"doc_id {id_type}, ids binary, text string"
    )
