"""Secrets in texts, found by rules and by learned credential formats.

Three rules find assigned secrets, access keys and long hexadecimal strings.
What they find serves as labelled credentials: each kind's prefix tree is folded
into a probabilistic automaton by merging states whose futures do not differ
significantly.  Every other long token but plain numbers is then scored by how
likely those automata are to write it, and joins the finds if it is as likely as
most known credentials and likelier than under a model of ordinary long tokens.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import nsmallest
from math import log, log2, sqrt
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrow_rows import pieces, strings
from adtally.sources.tables import read_table
from adtally.workspace import new_work_dir

KINDS = ("assign", "access", "hex", "format")
#: Labelled credentials of a kind, and ordinary tokens, that an automaton is learned from at most.
FIT_VALUES = 800
#: Of a longer credential, its start and end of this length are learned: what marks a format stands there.
FIT_ENDS = 40
#: Share of a kind's credentials from which on a common start is learned letter by letter.
COMMON = 0.1
#: Share of known credentials that a format must be at least as likely as.
STRICT = 0.1

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
_SHAPES = str.maketrans(
    {c: "0" for c in "0123456789"} | {c: "a" for c in "abcdef"} | {c: "g" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"} | {c: "+" for c in "+/_.=-"}
)
_SYMBOLS = 6  # the five shapes of characters, and the end
#: What naming one character of a shape costs in bits.
_CHOICE = {"0": log2(10), "a": log2(6), "g": log2(20), "A": log2(26), "+": log2(6)}

#: kind, start, end (code points, end exclusive) and where the credential itself starts.
Found = tuple[str, int, int, int]


def rule_finds(text: str) -> list[Found]:
    """What the three rules find, by start and kind."""
    found = [("assign", m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    found += [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


class State:
    """How often strings came here, ended here and went on with each symbol."""

    __slots__ = ("seen", "ended", "went", "next")

    def __init__(self):
        self.seen, self.ended, self.went, self.next = 0, 0, {}, {}


class Automaton:
    """A probabilistic automaton over the shapes of characters, after starts that many values share.

    With ``words``, an automaton of ordinary tokens, it accepts only what is
    likelier to be one of its own.
    """

    def __init__(self, values: list[str], doubt: float = 0.05, words: Automaton | None = None):
        self.start, self.words = State(), words
        learned = [value if len(value) <= 2 * FIT_ENDS else value[:FIT_ENDS] + value[-FIT_ENDS:] for value in values]
        starts = Counter(value[:n] for value in learned for n in range(1, min(len(value), FIT_ENDS) + 1))
        self.common = {start for start, count in starts.items() if count >= max(COMMON * len(values), 10)}
        for value in learned:
            state = self.start
            state.seen += 1
            for symbol in self.symbols(value):
                state.went[symbol] = state.went.get(symbol, 0) + 1
                state = state.next.setdefault(symbol, State())
                state.seen += 1
            state.ended += 1
        self.width = sqrt(0.5 * log(2 / doubt))
        self._merge()
        likely = sorted(self.score(value) for value in values)
        self.least = likely[int(STRICT * len(likely))] if likely else 0.0

    def _merge(self) -> None:
        """Fold each state into the first kept one that it is compatible with, most visited first."""
        kept = [self.start]
        while True:
            edges = [(s, symbol) for s in kept for symbol, n in s.next.items() if not any(n is k for k in kept)]
            if not edges:
                return
            parent, symbol = max(edges, key=lambda e: e[0].next[e[1]].seen)
            state = parent.next[symbol]
            into = next((k for k in kept if self._alike(k, state)), None)
            if into is None:
                kept.append(state)
            else:
                parent.next[symbol] = into
                self._fold(into, state)

    def _alike(self, a: State, b: State) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            bound = self.width * (1 / sqrt(a.seen) + 1 / sqrt(b.seen))
            if abs(a.ended / a.seen - b.ended / b.seen) > bound:
                return False
            if any(abs(a.went.get(s, 0) / a.seen - b.went.get(s, 0) / b.seen) > bound for s in a.went.keys() | b.went.keys()):
                return False
            todo += [(a.next[s], n) for s, n in b.next.items() if s in a.next]
        return True

    @staticmethod
    def _fold(into: State, state: State) -> None:
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            a.seen, a.ended = a.seen + b.seen, a.ended + b.ended
            for symbol, count in b.went.items():
                a.went[symbol] = a.went.get(symbol, 0) + count
                if symbol in a.next:
                    todo.append((a.next[symbol], b.next[symbol]))
                else:
                    a.next[symbol] = b.next[symbol]

    def symbols(self, value: str) -> list[str]:
        """The characters of a common start, each marked as such, and the shapes of all others."""
        known = 0
        while known < len(value) and value[: known + 1] in self.common:
            known += 1
        return ["=" + c for c in value[:known]] + list(value[known:].translate(_SHAPES))

    def accepts(self, value: str) -> bool:
        """Whether a token looks like the values that this was learned from."""
        score = self.score(value)
        return score >= self.least and (self.words is None or score > self.words.score(value))

    def score(self, value: str) -> float:
        """Mean log2 probability of a string's characters and its end."""
        total, state = 0.0, self.start
        for symbol in self.symbols(value):
            total += log2((state.went.get(symbol, 0) + 0.01) / (state.seen + 0.01 * _SYMBOLS)) - _CHOICE.get(symbol, 0.0)
            state = state.next.get(symbol, self.start)
        return (total + log2((state.ended + 0.01) / (state.seen + 0.01 * _SYMBOLS))) / (len(value) + 1)


def _covers(found: list[Found]) -> Callable[[int, int], bool]:
    """A test of whether the rules' finds cover a stretch of text completely."""
    starts, ends = [], []
    for _, start, end, _ in found:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def covers(start: int, end: int) -> bool:
        stretch = bisect_right(starts, start) - 1
        return stretch >= 0 and ends[stretch] >= end

    return covers


def candidates(text: str, found: list[Found]) -> Iterator[tuple[int, int]]:
    """Long tokens but plain numbers that the rules' finds do not cover."""
    covers = _covers(found)
    return (m.span() for m in _CANDIDATE.finditer(text) if not m[0].isdigit() and not covers(*m.span()))


def learn_formats(documents: DataFrame, text_col: str = "text", fit_values: int = FIT_VALUES) -> list[Automaton]:
    """An automaton for each kind of credential that the rules find in ``documents``.

    Of each kind at most ``fit_values`` different credentials are used, of any
    length, chosen by their checksum from all texts; so are the ordinary tokens
    that they are told from.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "secret_formats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, int] = {}  # those with the smallest checksums so far
        for batch in pieces(batches):
            known = set()
            for text in strings(batch.column(0)):
                found = rule_finds(text)
                known.update((f[0], text[f[3] : f[2]]) for f in found)
                words.update((text[start:end], crc32(text[start:end].encode())) for start, end in candidates(text, found))
            words = dict(nsmallest(fit_values, words.items(), key=lambda w: (w[1], w[0])))
            if known:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*sorted(known))], ["kind", "value"])
        if words:
            yield pa.RecordBatch.from_arrays([pa.array(["word"] * len(words)), pa.array(list(words))], ["kind", "value"])

    documents.select(F.col(text_col).cast("string")).mapInArrow(run, "kind string, value string").distinct().write.parquet(folder)
    known, order = spark.read.parquet(folder), (F.crc32(F.col("value").cast("binary")), "value")
    chosen = {kind: known.where(F.col("kind") == kind).orderBy(*order).limit(fit_values).collect() for kind in ("word", *KINDS[:3])}
    values = {kind: sorted(row["value"] for row in rows) for kind, rows in chosen.items()}
    words = Automaton(values.pop("word"))
    return [Automaton(found, words=words) for found in values.values() if found]


def secret_finds(text: str, formats: list[Automaton]) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret in a text, by start and kind."""
    known = rule_finds(text)
    found = [f[:3] for f in known]
    found += [("format", start, end) for start, end in candidates(text, known) if any(f.accepts(text[start:end]) for f in formats)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(documents: DataFrame, formats: list[Automaton], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` of every row; ``spans`` lists ``kind, start, end`` in code points, end exclusive.

    Null and empty texts have no spans.  Rows keep their ids, also null or
    repeated ones; an empty table gives no rows and other columns are not read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(formats)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [[dict(zip(("kind", "start", "end"), f)) for f in secret_finds(text, sent.value)] for text in strings(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["id", "spans"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(documents: DataFrame, formats: list[Automaton], text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``documents`` with each secret in the text replaced by ``mark``; overlapping secrets become one.

    Texts without secrets, null ones included, stay as they are, as do all other columns.
    """
    sent = documents.sparkSession.sparkContext.broadcast(formats)

    def clean(text: str | None) -> str | None:
        found = secret_finds(text, sent.value) if text else []
        out, at = [], 0
        for _, start, end in found:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:] if found else text

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([clean(text.as_py()) for text in texts], pa.string())

    return documents.withColumn(text_col, redact(F.col(text_col).cast("string")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(documents: DataFrame) -> DataFrame:
    """Counts and spans of the secrets in each document."""
    found = find_secrets(documents, learn_formats(documents))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_rule = spans_text(F.filter("spans", lambda s: s["kind"] != "format"))
    return found.select(
        F.col("id").alias("doc_id"), *map(count, KINDS[:3]), F.sha2(by_rule.cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table."""
    return secret_spans(read_table(spark, root, "documents"))
