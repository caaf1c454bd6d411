"""Byte-level BPE by longest matches, in time linear in the text.

A sequence of tokens is the BPE encoding of its bytes exactly when each pair of
neighbours is the encoding of its own bytes.  So the last token of every prefix
can be found from left to right: the longest vocabulary entry that ends there
and fits the last token of what comes before it.  Bytes are mapped to Latin-1
characters, so that pyahocorasick finds all entries in one pass.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrow_rows import pieces, strings
from adtally.sources.tables import read_table

#: How these vocabularies split a text before any merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces, and pairs of tokens, kept in a worker at a time.
KEPT = 700_000
NEVER = 1 << 62


class ByteBpe:
    """Encodes and decodes with the merge ranks of one vocabulary file."""

    _shared: dict[str, ByteBpe] = {}

    @classmethod
    def shared(cls, rank_file: bytes) -> ByteBpe:
        """One codec per Python worker."""
        key = hashlib.sha256(rank_file).hexdigest()
        if key not in cls._shared:
            cls._shared[key] = cls(rank_file)
        return cls._shared[key]

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        import ahocorasick
        import regex

        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.find_pieces = regex.compile(split).findall
        self.matches = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[bytes, int, int]]] = {}
        self.fits: dict[int, bool] = {}
        self.kept: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        kept, out = self.kept, []
        for piece in self.find_pieces(text):
            ids = kept.get(piece)
            if ids is None:
                if len(kept) >= KEPT:
                    kept.clear()
                ids = np.array(self.encode_piece(piece.encode()), dtype="<u4").tobytes()
                if len(piece) <= 64:
                    kept[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        last: list[tuple[int, int] | None] = [None] * (len(piece) + 1)
        for end, match in self.matches.iter(piece.decode("latin-1")):  # of one end, longest first
            if last[end + 1] is None:
                start = end + 1 - match[1]
                before = last[start]
                if self._whole(match[0]) if not start else before and self._fit(before[0], match[0]):
                    last[end + 1] = match
        ids, at = [], len(piece)
        while at:
            rank, size = last[at]
            ids.append(rank)
            at -= size
        return ids[::-1]

    def _whole(self, token: int) -> bool:
        """Whether the merges do make this token from its bytes."""
        return bool(self._edge(token, 0))

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """What stands at one edge (0 left, 1 right) of a token while its bytes merge.

        Each entry is (bytes, rank that made it, rank that merges it further);
        empty if the merges never lead to the token.
        """
        found = self.edges.get((token, side))
        if found is None:
            parts = [bytes([b]) for b in self.tokens[token]]
            found, born = [], -1
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                if at == (len(parts) - 2 if side else 0):
                    found.append((parts[-side], born, rank))
                    born = rank
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = [*found, (parts[0], born, NEVER)] if len(parts) == 1 else []
            self.edges[token, side] = found
        return found

    def _fit(self, left: int, right: int) -> bool:
        """Whether no merge crosses from ``left`` into ``right`` before both are whole."""
        key = left << 32 | right
        fit = self.fits.get(key)
        if fit is None:
            fit = bool(self._edge(right, 0))
            for a, a_born, a_gone in self._edge(left, 1) if fit else ():
                for b, b_born, b_gone in self._edge(right, 0):
                    # Both must stand side by side; of equal ranks, merges go from left to right.
                    if a_born < b_gone and b_born < a_gone:
                        crossing = self.ranks.get(a + b, NEVER)
                        if crossing < a_gone and crossing <= b_gone and crossing != NEVER:
                            fit = False
            if len(self.fits) >= KEPT:
                self.fits.clear()
            self.fits[key] = fit
        return fit


def encode_texts(
    documents: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``id, n_tokens, ids`` of every text; with ``decode`` also ``decoded``, the bytes that the ids stand for.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text is empty
    and has no tokens.  Rows keep their ids, also null or repeated ones; other
    columns are not read.  The rank file is read here and sent to the tasks.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe.shared(rank_file)
        for batch in pieces(batches):
            ids = [codec.encode(text) for text in strings(batch.column(1))]
            columns = {"id": batch.column(0), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                       "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([codec.decode(i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, n_tokens long, ids binary" + ", decoded binary" * decode)


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the bytes they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_texts(documents, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), decode=True)
    return coded.select(
        F.col("id").alias("doc_id"), "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE round trip of the whole ``documents`` table."""
    return token_digests(read_table(spark, root, "documents"))
