"""Encoding text with a merge-type SentencePiece vocabulary, and decoding it again.

A text is normalised, cut into segments that no merge can cross, and each segment is merged
pair by pair: an agenda holds every adjacent pair of symbols that forms a piece, and the pair
of the best score, the leftmost among equals, is merged first. Segments repeat a lot, so each
worker remembers a bounded number of them.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table

SPACE = "▁"  # how the vocabulary writes a space
MODEL_FILE = "piece_bpe_32k.model"
FEW = 48  # symbols up to which a list is a faster agenda than a heap
UNCHECKED = 20_000  # new segments held against the library at a time
NONE = float("inf")


class MergeEncoder:
    """Encodes texts with the vocabulary of a serialized merge-type model.

    ``remember`` bounds the segments kept with their ids; it changes the speed only. With
    ``check`` each segment met for the first time is also encoded by the library, and a
    difference raises an error; as no merge leaves a segment, that covers whole texts.
    """

    def __init__(self, model: bytes, remember: int = 300_000, check: bool = True):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.ids: dict[str, int] = {}
        self.costs: dict[str, float] = {}
        for i in range(lib.get_piece_size()):
            if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i):
                continue
            if lib.is_unused(i):
                raise ValueError("vocabularies with unused pieces are not supported")
            piece = lib.id_to_piece(i)
            self.ids[piece] = i
            self.costs[piece] = -lib.get_score(i)
        by_byte = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_ids = by_byte if all(lib.is_byte(i) for i in by_byte) else None
        if lib.normalize("\na b") != f"{SPACE}\na{SPACE}b" or any(re.search(f"\n|[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("only vocabularies that mark word starts and keep line ends are supported")
        signs = re.escape("".join(sorted(self._signs())))
        self.segments = re.compile(f"{SPACE}*(?:[{signs}]+|[^{signs}{SPACE}]+)|{SPACE}+")
        self.as_text = [str(i) for i in range(lib.get_piece_size())]
        self.line_end = lib.encode("\n")
        self.check = check
        self.known = _Known(self, remember)

    def _signs(self) -> set[str]:
        """Characters that share pieces with each other only, ASCII's signs among them: no
        merge joins one of them with any other character."""
        signs = set(string.punctuation + "\n")
        pairs = {(a, b) for piece in self.ids for a, b in zip(piece, piece[1:]) if a != SPACE}
        while more := {c for pair in pairs for c in pair if (pair[0] in signs) != (pair[1] in signs)} - signs:
            signs |= more
        return signs

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text``, without begin or end marks."""
        segments = self.segments.findall(self.library.normalize(text))
        return np.frombuffer(b"".join(map(self.known.__getitem__, segments)), "<i4")

    def encode_batch(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text of a batch, whose new segments are checked before it ends."""
        for text in texts:
            yield self.encode(text or "")
            if len(self.known.new) >= UNCHECKED:
                self.known.settle(self.check)
        self.known.settle(self.check)

    def ids_of(self, segment: str) -> list[int]:
        """The ids of a segment, found by merging its symbols."""
        symbols = self._merge_few(segment) if len(segment) <= FEW else self._merge_many(segment)
        return [i for s in symbols for i in ((self.ids[s],) if s in self.ids else self._spelled(s))]

    def _merge_few(self, segment: str) -> list[str]:
        """With few symbols the agenda is a plain list, searched for the best pair: ``costs[i]``
        belongs to the symbols ``i`` and ``i + 1``."""
        symbols, cost = list(segment), self.costs.get
        costs = [cost(a + b, NONE) for a, b in zip(symbols, symbols[1:])]
        while costs and (least := min(costs)) != NONE:
            at = costs.index(least)
            pair = symbols[at] + symbols[at + 1]
            symbols[at : at + 2] = [pair]
            del costs[at]
            if at < len(costs):
                costs[at] = cost(pair + symbols[at + 1], NONE)
            if at:
                costs[at - 1] = cost(symbols[at - 1] + pair, NONE)
        return symbols

    def _merge_many(self, segment: str) -> list[str]:
        """With many symbols the agenda is a heap, and merged symbols leave gaps."""
        symbols: list[str | None] = list(segment)
        costs = self.costs
        agenda = [(costs[p], i, p) for i, p in enumerate(map(str.__add__, segment, segment[1:])) if p in costs]
        heapq.heapify(agenda)
        end = len(symbols)
        before = list(range(-1, end))
        after = list(range(1, end + 1))
        symbols.append(None)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right, symbol = after[left], symbols[left]
            # A pair is stale once either of its symbols has been merged with another.
            if symbol is None or right == end or symbol + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, None
            nearer, further = before[left], after[right]
            after[left], before[further] = further, left
            if further != end and (p := pair + symbols[further]) in costs:
                heapq.heappush(agenda, (costs[p], left, p))
            if nearer >= 0 and (p := symbols[nearer] + pair) in costs:
                heapq.heappush(agenda, (costs[p], nearer, p))
        return [s for s in symbols if s is not None]

    def _spelled(self, symbol: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or the id for unknown ones."""
        return [self.byte_ids[b] for b in symbol.encode()] if self.byte_ids else [self.library.unk_id()]


class _Known(dict):
    """Ids of segments as 32-bit numbers, merged when first asked for. Beyond ``remember``
    segments only those asked for since the last clearing stay."""

    def __init__(self, encoder: MergeEncoder, remember: int):
        self.encoder, self.remember = encoder, remember
        self.earlier: dict[str, bytes] = {}
        self.new: list[str] = []

    def __missing__(self, segment: str) -> bytes:
        ids = self.earlier.get(segment)
        if ids is None:
            ids = b"".join(i.to_bytes(4, "little") for i in self.encoder.ids_of(segment))
            self.new.append(segment)
        self[segment] = ids
        return ids

    def settle(self, check: bool) -> None:
        """Hold new segments against the library, and clear what is too much."""
        if check:
            # A line end before each segment keeps the space that the library adds apart.
            found = self.encoder.library.encode(["\n" + s for s in self.new], num_threads=1)
            for segment, ids in zip(self.new, found):
                if np.frombuffer(self[segment], "<i4").tolist() != ids[len(self.encoder.line_end) :]:
                    raise ValueError(f"ids differ from the library's for {segment[:200]!r}")
        self.new.clear()
        if len(self) >= self.remember:
            self.earlier = dict(self)
            self.clear()


def read_model(path: str | None = None) -> bytes:
    """The serialized model at ``path``, by default the merge-type model in the folder that
    TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _encoder(model: bytes, check: bool) -> MergeEncoder:
    """A worker's encoder, which keeps what it has learnt from one task to the next."""
    return MergeEncoder(model, check=check)


def _per_text(model: bytes, returns: str, result: Callable, check: bool):
    """An Arrow-batched function of a text column; ``result(encoder, ids)`` gives a row."""

    @F.pandas_udf(returns)
    def run(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(model, check)
        rows = [result(encoder, ids) for ids in encoder.encode_batch(texts)]
        return pd.DataFrame(rows, columns=[part.split()[0] for part in returns.split(", ")])

    return run


def encode(
    docs: DataFrame, text_col: str = "text", out_col: str = "tokens", model: bytes | None = None, check: bool = True,
    decoded: bool = True,
) -> DataFrame:
    """Add ``out_col``: a struct of the ids of each whole text and, if ``decoded``, the text
    they decode to (else null).

    Null texts count as empty and have no ids; repeated rows each keep their own result; a
    column already named ``out_col`` is replaced. With ``check`` the sentencepiece library
    encodes each batch's new segments too, and a difference stops the job. The model, a file
    of fixed size, travels with the function, so executors need no copy of it.
    """
    result = lambda e, ids: (ids, e.library.decode(ids.tolist()) if decoded else None)
    run = _per_text(model or read_model(), "ids array<int>, decoded string", result, check)
    return docs.withColumn(out_col, run(F.col(text_col).cast("string")))


def encode_digests(
    docs: DataFrame, text_col: str = "text", out_col: str = "tokens", model: bytes | None = None, check: bool = True
) -> DataFrame:
    """Like :func:`encode`, but ``out_col`` holds only the number of ids, the SHA-256 of the
    comma-joined ids and that of the decoded text, for audits that needn't keep the ids."""

    def digests(encoder: MergeEncoder, ids: np.ndarray):
        ids = ids.tolist()
        decoded = encoder.library.decode(ids)
        return (
            len(ids),
            hashlib.sha256(",".join(map(encoder.as_text.__getitem__, ids)).encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    run = _per_text(
        model or read_model(), "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests, check
    )
    return docs.withColumn(out_col, run(F.col(text_col).cast("string")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the round trip,
    so that two tokenizer set-ups can be compared without moving the tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_digests(docs).select("doc_id", "tokens.*")
