"""SentencePiece encoding and decoding, with giant texts cut into chunks.

A BPE encoding is the one sequence of pieces in which every two neighbours are stable: the
model, given just the two, returns them. So it is a best path, with a score of 0 for a
stable pair and minus infinity for any other, and a chunk of a text can be described by
which pieces across its end can follow which pieces across its start: a max-plus matrix.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import blocks, saved

SPACE = "▁"

# Texts of more characters are cut into chunks of that many.
CHUNK_CHARS = 1 << 16

# Neighbouring chunks that one task combines.
CHUNK_FAN = 64

# A piece by its start and end in the text.
Piece = tuple[int, int]


class PieceModel:
    """A SentencePiece BPE model and the stability of pairs of its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        kinds = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.vocabulary = {self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                           if not any(kind(i) for kind in kinds)}
        self.longest = max(map(len, self.vocabulary))
        self._skip = len(self.model.encode("\n"))
        self.stable = functools.lru_cache(maxsize=1 << 18)(self._stable)

    def ids(self, text: str) -> list[int]:
        """Ids of a part of a text: no space is added in front."""
        return self.model.encode(f"\n{text}")[self._skip:]  # nothing merges with a line break

    def _stable(self, one: str, two: str) -> bool:
        return self.ids(one + two) == self.ids(one) + self.ids(two)

    def ends(self, text: str, start: int) -> Iterator[int]:
        """Ends of the pieces of ``text`` from ``start``; an unknown character is one piece."""
        for end in range(start + 1, min(start + self.longest, len(text)) + 1):
            if end == start + 1 or text[start:end] in self.vocabulary:
                yield end

    def across(self, text: str, border: int) -> list[Piece]:
        """Pieces that start before ``border`` and end there or later."""
        return [(start, end) for start in range(max(0, border - self.longest), border)
                for end in self.ends(text, start) if end >= border]


def _cut(text: str, start: int, stop: int, last: bool = False) -> int | None:
    """First (or last) place in ``start .. stop`` where a word begins, which no piece spans."""
    start = max(start, 1)
    at = text.rfind(SPACE, start, stop) if last else text.find(SPACE, start, stop)
    while at > 0 and text[at - 1] == SPACE:
        at = text.rfind(SPACE, start, at) if last else text.find(SPACE, at + 1, stop)
    return at if at >= start else None


def _walk(model: PieceModel, text: str, entries: list[Piece], stop: int) -> dict[Piece, dict[int, Piece | None]]:
    """All pieces that start before ``stop`` and can follow the entries.

    Each has, for every entry (by number) that leads to it, the piece before it.
    """
    reached: dict[Piece, dict[int, Piece | None]] = {}
    open_at: dict[int, list[Piece]] = {}
    for n, piece in enumerate(entries):
        reached.setdefault(piece, {})[n] = None
        open_at.setdefault(piece[1], []).append(piece)
    while open_at and (at := min(open_at)) < stop:
        before = open_at.pop(at)
        for end in model.ends(text, at):
            piece, came = (at, end), {}
            for one in before:
                if model.stable(text[one[0]:one[1]], text[at:end]):
                    came.update({n: one for n in reached[one] if n not in came})
            if came:
                reached[piece] = came
                open_at.setdefault(end, []).append(piece)
    return reached


def transfer(model: PieceModel, text: str, start: int, stop: int) -> np.ndarray:
    """Max-plus matrix from the pieces across ``start`` to those across ``stop``."""
    entries = model.across(text, start) if start else [(0, 0)]
    exits = model.across(text, stop)
    head, tail = _cut(text, start, stop), _cut(text, start, stop, last=True)
    if head is None:
        reached = _walk(model, text, entries, stop)
        return np.array([[0.0 if n in reached.get(e, ()) else -np.inf for e in exits] for n in range(len(entries))])
    # All ways meet where a word begins: one column into it, one row out of it.
    reached = _walk(model, text, entries, head)
    into = np.full((len(entries), 1), -np.inf)
    for (_, end), ways in reached.items():
        if end == head:
            into[list(ways)] = 0.0
    reached = _walk(model, text, [(tail, tail)], stop)
    return into + np.array([[0.0 if e in reached else -np.inf for e in exits]])


def product(matrices: list[np.ndarray]) -> np.ndarray:
    """Max-plus product: the matrix of neighbouring chunks taken as one."""
    return functools.reduce(lambda one, two: np.stack([(row[:, None] + two).max(axis=0) for row in one]), matrices)


def best_borders(matrices: list[np.ndarray], entry: int = 0, leave: int | None = None) -> list[int]:
    """Which piece across the end of each chunk is on the best path from ``entry`` to ``leave`` (by default any)."""
    ahead = [matrices[0][entry]]
    for matrix in matrices[1:]:
        ahead.append((ahead[-1][:, None] + matrix).max(axis=0))
    chosen = [int(ahead[-1].argmax()) if leave is None else leave]
    for before, matrix in zip(ahead[-2::-1], matrices[:0:-1]):
        chosen.append(int((before + matrix[:, chosen[-1]]).argmax()))
    return chosen[::-1]


def _borders(chunks: DataFrame, fan: int) -> DataFrame:
    """``row, n, entry, leave``: the pieces across both ends of each chunk on the best path through its text.

    ``chunks`` has ``row, n, entries, matrix``. Up to ``fan`` neighbouring matrices are multiplied by
    one task, and their products again, until a text has no more than ``fan``. Then the pieces across
    the borders of each product are known, and those inside it follow.
    """
    def matrices(part: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(m, np.float32).reshape(entries, -1) for m, entries in zip(part["matrix"], part["entries"])]

    def multiply(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("n")
        whole = product(matrices(part))
        return pd.DataFrame({"row": part["row"].iloc[:1].to_numpy(), "n": part["n"].iloc[:1].to_numpy() // fan,
                             "entries": [len(whole)], "matrix": [whole.tobytes()]})

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("n")
        entry, leave = int(part["from"].iloc[0]), int(part["to"].iloc[0])
        ends = best_borders(matrices(part), entry, None if leave < 0 else leave)
        return pd.DataFrame({"row": part["row"], "n": part["n"], "entry": [entry, *ends[:-1]], "leave": ends})

    chunks = saved(chunks.withColumn("group", F.floor(F.col("n") / fan).cast("int")))
    if (chunks.agg(F.max("group")).first()[0] or 0) == 0:
        bounded = chunks.select("*", F.lit(0).alias("from"), F.lit(-1).alias("to"))
    else:
        products = chunks.groupBy("row", "group").applyInPandas(multiply, "row long, n int, entries int, matrix binary")
        outer = _borders(products, fan).select("row", F.col("n").alias("group"), F.col("entry").alias("from"), F.col("leave").alias("to"))
        bounded = chunks.join(outer, ["row", "group"])
    return bounded.groupBy("row", "group").applyInPandas(choose, "row long, n int, entry int, leave int")


def _path(reached: dict[Piece, dict[int, Piece | None]], last: Piece) -> list[Piece]:
    path = []
    while reached[last][0] is not None:
        path.append(last)
        last = reached[last][0]
    return path[::-1]


def chunk_ids(model: PieceModel, text: str, start: int, stop: int, entry: int, leave: int) -> list[int]:
    """Ids of the pieces that start in ``start .. stop``, given the pieces across both ends."""
    entered = model.across(text, start)[entry] if start else (0, 0)
    left = model.across(text, stop)[leave]
    head, tail = _cut(text, start, stop), _cut(text, start, stop, last=True)
    if head is None:
        path = _path(_walk(model, text, [entered], stop), left)
        return [i for a, b in path for i in model.ids(text[a:b])]
    reached = _walk(model, text, [entered], head)
    into = _path(reached, next(p for p in reached if p[1] == head))
    out = _path(_walk(model, text, [(tail, tail)], stop), left)
    return ([i for a, b in into for i in model.ids(text[a:b])] + model.ids(text[head:tail])
            + [i for a, b in out for i in model.ids(text[a:b])])


@functools.lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(path)


def _giant_ids(docs: DataFrame, path: str, chunk: int, fan: int) -> DataFrame:
    """``doc_id, ids`` of texts that are cut into chunks, each worked on by a task of its own."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = _model(path).longest
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                text = SPACE + text.as_py().replace(" ", SPACE)
                for n, start in enumerate(range(0, len(text), chunk)):
                    stop, first = min(start + chunk, len(text)), max(0, start - around)
                    yield pa.RecordBatch.from_pydict({
                        "row": [row.as_py()], "doc_id": pa.array([doc_id.as_py()], pa.int64()), "n": pa.array([n], pa.int32()),
                        "part": [text[first:stop + around]], "start": pa.array([start - first], pa.int32()),
                        "stop": pa.array([stop - first], pa.int32())})

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [transfer(_model(path), *c) for c in zip(batch["part"], batch["start"], batch["stop"])]
            yield pd.DataFrame({"row": batch["row"], "n": batch["n"], "entries": [len(m) for m in found],
                                "matrix": [m.astype(np.float32).tobytes() for m in found]})

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[name] for name in ("part", "start", "stop", "entry", "leave"))
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "n": batch["n"],
                                "ids": [chunk_ids(_model(path), *c) for c in zip(*columns)]})

    chunks = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                   .mapInArrow(cut, "row long, doc_id long, n int, part string, start int, stop int")
                   .repartition("row", "n"))
    borders = _borders(chunks.mapInPandas(measure, "row long, n int, entries int, matrix binary"), fan)
    return (chunks.join(borders, ["row", "n"])
            .mapInPandas(encode, "row long, doc_id long, n int, ids array<int>")
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("parts"))
            .select("doc_id", F.flatten("parts.ids").alias("ids")))


def encode_texts(docs: DataFrame, model: str, chunk: int = CHUNK_CHARS, fan: int = CHUNK_FAN) -> DataFrame:
    """Ids of every text of ``docs`` (``doc_id, text``): exactly those of the SentencePiece library.

    ``model`` is the path of a BPE model file (on every worker) that does not change texts
    before encoding. Texts of up to ``chunk`` characters are encoded whole. Longer ones are
    cut anywhere; each chunk gives its max-plus matrix, neighbouring matrices are combined, up to
    ``fan`` at a time, into the best piece across each border, and from there each chunk is
    encoded on its own.

    Returns ``doc_id, ids``, one row per row of ``docs``. Null and empty texts have no ids.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = [text or "" for text in block["text"].to_pylist()]
            ids = _model(model).model.encode(texts, num_threads=1)
            yield pa.RecordBatch.from_pydict({"doc_id": block["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    return (docs.where(~giant).mapInArrow(encode, "doc_id long, ids array<int>")
            .union(_giant_ids(docs.where(giant), model, chunk, fan)))


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """The text of each row of ``encoded`` (``doc_id, ids``), beside its other columns."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                texts = _model(model).model.decode([ids or [] for ids in part["ids"].to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    schema = encoded.drop("text").schema.add("text", "string")
    return encoded.drop("text").mapInArrow(decode, schema)
