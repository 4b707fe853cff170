"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

The normaliser (blanks become ``_`` marks, one mark goes in front), the pieces and the byte
fallback are compiled once.  A text is composed with them into a lattice: every piece that
matches is an arc, and a character that no piece covers is an arc of its UTF-8 bytes.  The
encoding is the path of least total weight (the tropical semiring).

* In a unigram model an arc weighs minus the piece's score.
* In a merge model (BPE) an arc weighs nothing after a piece that merging would leave beside
  it, and is closed otherwise.  A segmentation is the model's own exactly if all its
  neighbours are such pairs, so one path stays open.

No piece continues over certain boundaries (before a blank, or between letters and other
signs), so the text falls into short independent chunks whose paths are remembered.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Ways to cut a text into chunks, finest first; the first that cuts no piece is used.
_CHUNKS = (
    f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
    "(?s:.+)",
)
#: Chunks remembered by each worker process, from one task to the next.
_KNOWN_CHUNKS = 400_000
_PATHS: dict[str, dict[str, bytes]] = {}
_BYTE_WEIGHT = 1e6


class _Neighbours(dict):
    """Which pairs of pieces merging leaves side by side, worked out when first asked for."""

    def __init__(self, score: dict[str, float], halves: dict[str, tuple[str, str]]):
        super().__init__()
        self._score, self._halves, self._edges = score, halves, ({}, {})

    def __reduce__(self):
        return _Neighbours, (self._score, self._halves)

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one end of a piece while it is merged, the last first, each
        with the score of the merge that takes it in."""
        if piece not in self._edges[side]:
            edge, part, taken = [], piece, -math.inf
            while part:
                edge.append((part, taken))
                taken = self._score[part]
                part = self._halves[part][side] if len(part) > 1 and part in self._halves else ""
            self._edges[side][piece] = edge
        return self._edges[side][piece]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        """No part at the end of one may join a part at the start of the other before it is
        taken into its own piece."""
        apart = True
        for left, left_taken in self._edge(pair[0], 1):
            for right, right_taken in self._edge(pair[1], 0):
                joined = self._score.get(left + right)
                if joined is not None and joined > left_taken and joined >= right_taken:
                    apart = False
        self[pair] = apart
        return apart


class PieceTransducer:
    """The compiled model.  Pickles to the vocabulary, so it can travel with a task."""

    def __init__(self, model_path: str):
        model = model_format.ModelProto()
        model.ParseFromString(Path(model_path).read_bytes())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that leave characters and blanks as they are can be compiled")
        kind = model_format.ModelProto.SentencePiece
        self._prefix = SPACE if rules.add_dummy_prefix else ""
        self._merges = model.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self._score = {p.piece: p.score for p in model.pieces if p.type == kind.NORMAL}
        self._id = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        self._byte = [0] * 256
        self._bytes = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == kind.BYTE:
                self._byte[int(p.piece, 16) if p.piece.startswith("0x") else int(p.piece[1:-1], 16)] = i
                self._bytes[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kind.NORMAL:
                self._bytes[i] = p.piece.replace(SPACE, " ").encode()
        if not any(self._byte):
            raise ValueError("the model has no byte pieces")
        if self._merges:  # pieces that merging never yields are no arcs
            halves = {piece: found for piece in self._id if (found := self._last_merge(piece))}
            self._id = {piece: i for piece, i in self._id.items() if piece in halves}
            self._pairs = _Neighbours(self._score, halves)
        self._longest = max(map(len, self._id), default=1)
        self._chunks = next(c for c in _CHUNKS if all(map(re.compile(c).fullmatch, self._id)))
        self._name = f"{model_path}:{zlib.crc32(model.SerializeToString())}"
        self._paths = _PATHS.setdefault(self._name, {})

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_paths"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._paths = _PATHS.setdefault(self._name, {})

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two halves whose merge completes a piece (best score first, leftmost among
        equals); none if merging its characters ends in something else."""
        parts, halves = list(piece), (piece, "")
        while len(parts) > 1:
            scores = [self._score.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -math.inf:
                return None
            at = scores.index(best)
            halves = parts[at], parts[at + 1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return halves

    def shortest_path(self, chunk: str) -> list[int]:
        """Token ids of the lightest path through a chunk's lattice."""
        ids: list[int] = []
        for piece in self._open_path(chunk) if self._merges else self._lightest_path(chunk):
            if piece in self._id:
                ids.append(self._id[piece])
            else:
                ids += [self._byte[b] for b in piece.encode("utf-8", "replace")]
        return ids

    def _open_path(self, chunk: str) -> list[str]:
        """The one path of a merge model without a closed arc, by depth-first search.  A prefix
        has one open path at most, so a place that was left once is never tried again."""
        path, left, at, longest = [], set(), 0, self._longest
        known, apart, size = self._id, self._pairs, len(chunk)
        while at < size:
            before = path[-1] if path and path[-1] in known else None
            for end in range(min(size, at + longest), at, -1):
                piece = chunk[at:end]
                if piece in known and end not in left and (before is None or apart[before, piece]):
                    break
            else:
                end, piece = at + 1, chunk[at]
                if piece in known or end in left:
                    left.add(at)
                    at -= len(path[-1])
                    longest = len(path.pop()) - 1
                    continue
            path.append(piece)
            at, longest = end, self._longest
        return path

    def _lightest_path(self, chunk: str) -> list[str]:
        """The path of a unigram model with the least sum of weights, prefix by prefix."""
        cost, start = [0.0] + [math.inf] * len(chunk), [0] * (len(chunk) + 1)
        for end in range(1, len(chunk) + 1):
            for begin in range(max(0, end - self._longest), end):
                piece = chunk[begin:end]
                total = cost[begin] + (-self._score[piece] if piece in self._id else _BYTE_WEIGHT if len(piece) == 1 else math.inf)
                if total < cost[end]:
                    cost[end], start[end] = total, begin
        path, end = [], len(chunk)
        while end:
            path.append(chunk[start[end] : end])
            end = start[end]
        return path[::-1]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        chunks = re.findall(self._chunks, self._prefix + text.replace(" ", SPACE))
        path = self._paths
        try:
            found = b"".join(map(path.__getitem__, chunks))
        except KeyError:
            for chunk in chunks:
                if chunk not in path:
                    path[chunk] = array("i", self.shortest_path(chunk)).tobytes()
            found = b"".join(map(path.__getitem__, chunks))
        ids = np.frombuffer(found, np.int32)
        if len(self._paths) > _KNOWN_CHUNKS:
            self._paths.clear()
            if self._merges:
                self._pairs.clear()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[len(self._prefix) :]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens, token_ids, restored)`` for every row of ``docs`` (``doc_id``,
    ``text``).  ``restored`` says whether decoding the tokens gives the text back; only the
    mark that stands for a blank comes back as a blank.  A null or empty text has no tokens."""
    model = PieceTransducer(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                texts = [text.as_py() or "" for text in part.column(1)]
                ids = [model.encode(text) for text in texts]
                back = [model.decode(x) == text.replace(SPACE, " ") for x, text in zip(ids, texts, strict=True)]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
                sizes = pa.array([len(x) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, tokens, pa.array(back)], names)

    names = ["doc_id", "n_tokens", "token_ids", "restored"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, token_ids array<int>, restored boolean")


def decoder(model_path: str) -> Callable[[Column], Column]:
    """A function from a column of token id lists to their texts."""
    model = PieceTransducer(model_path)

    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda x: None if x is None else model.decode(np.asarray(x, np.int64)))

    return decode
