"""SentencePiece encoding of texts of any length, by a parallel scan over chunks.

A byte-pair encoding has a local test: pieces that follow one another are the encoding of their
text exactly if each neighbouring pair is the encoding of its own two pieces. So an encoding is
the only path through all pieces found in a text whose steps weigh 0 (the pair fits) and not
minus infinity, which is a product of matrices over (max, +). Long texts are cut into chunks.
A chunk's matrix says from which last piece before its start which last piece before its end is
reached; since weights are 0 or minus infinity, a row is the set of what it reaches. Products of
matrices are matrices of longer stretches: they are built pair by pair for groups of chunks, then
for whole texts. Going back through them gives the pieces at all borders, and then every chunk is
encoded on its own. Pieces never run on into a new word, so whole words are encoded by
SentencePiece itself, each different word once; only words cut by a border need the path.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cairn.llm.token_files import WordIds
from cairn.llm.words import Words, text_slices
from cairn.sinks.workspace import staged
from cairn.tables import read_table

CHUNK = 32_768
MODEL = "piece_bpe_32k.model"
BLANK = "▁"
# A word with the blanks before it.
WORD = re.compile(f"{BLANK}+[^{BLANK}]*")
MAX_KEPT_WORDS = 150_000
# Chunks held as Python objects, or decoded, at a time.
SLICE_ROWS = 64
# Chunks whose matrices are combined in one task before those of the whole text.
GROUP = 256


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


# A border state: where the last piece before a border ends, and that piece; None at the start
# of a word, where nothing before matters.
State = tuple[int, str | None]
Matrix = dict[State, list[State]]


class PieceLattice:
    """Encoding with the pieces of one byte-pair SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self._plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == p.BYTE}
        self.longest = max(map(len, self._ids))
        self._fits: dict[tuple[str, str], bool] = {}
        self._words: dict[str, list[int]] = {}

    def _fit(self, a: str | None, b: str) -> bool:
        """Whether ``a`` and ``b`` stay apart when they meet, and ``b`` is a piece as it is."""
        known = self._fits.get((a, b))
        if known is None:
            pieces = [b] if a is None else [a, b]
            known = self._plain.encode("".join(pieces)) == [i for p in pieces for i in self.ids(p)]
            self._fits[a, b] = known
        return known

    def ids(self, piece: str) -> list[int]:
        """The id of a piece; characters without one are written as their bytes."""
        known = self._ids.get(piece)
        return [known] if known is not None else [self._bytes[x] for x in piece.encode()]

    def _ending(self, text: str, at: int) -> Iterator[str]:
        """Pieces that end at ``at``; a character without a piece stands for itself."""
        for size in range(1, min(self.longest, at) + 1):
            piece = text[at - size : at]
            if size == 1 or piece in self._ids:
                yield piece

    def reach(self, text: str, end: int, entries: dict[State, int]) -> dict[State, tuple[int, State | None]]:
        """States up to ``end`` reached from ``entries``, each with the bits of the entries that
        reach it and the state before it."""
        found: dict[State, tuple[int, State | None]] = {state: (bits, None) for state, bits in entries.items()}
        at_place: dict[int, list[State]] = {}
        for state in entries:
            at_place.setdefault(state[0], []).append(state)
        for at in range(min(at_place, default=end) + 1, end + 1):
            for piece in self._ending(text, at):
                bits, before = 0, None
                for state in at_place.get(at - len(piece), ()):
                    if self._fit(state[1], piece):
                        bits, before = bits | found[state][0], state
                if bits and (at, piece) not in found:
                    found[at, piece] = bits, before
                    at_place.setdefault(at, []).append((at, piece))
        return found

    def path(self, text: str, entry: State, end: State) -> list[int]:
        """Ids of the pieces after ``entry`` up to and with ``end``."""
        found, pieces, state = self.reach(text, end[0], {entry: 1}), [], end
        while state != entry:
            pieces.append(state[1])
            state = found[state][1]
        return [i for piece in reversed(pieces) for i in self.ids(piece)]

    def words(self, text: str, start: int = 0, end: int | None = None) -> list[int]:
        """Ids of the whole words in ``text[start:end]``, each different word encoded once."""
        words = WORD.findall(text, start, len(text) if end is None else end)
        new = [word for word in dict.fromkeys(words) if word not in self._words]
        if len(self._words) + len(new) > MAX_KEPT_WORDS:
            self._words, new = {}, list(dict.fromkeys(words))
        self._words.update(zip(new, self._plain.encode(new, num_threads=1)))
        return [i for word in words for i in self._words[word]]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words that begin with their blanks."""
        return self._plain.encode([word.replace(" ", BLANK) for word in words], num_threads=1)

    def states(self, text: str, at: int) -> list[State]:
        """All states that a path may have at a border."""
        found: list[State] = []
        for place in range(max(at - self.longest + 1, 0), at + 1):
            if _starts_word(text, place):
                found.append((place, None))
            else:
                found += [(place, piece) for piece in self._ending(text, place)]
        return found


def _starts_word(text: str, at: int) -> bool:
    return at == 0 or at < len(text) and text[at] == BLANK and text[at - 1] != BLANK


def _word_starts(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The first and the last word start in ``start .. end``."""
    first = next((i for i in range(start, end + 1) if _starts_word(text, i)), None)
    return None if first is None else (first, next(i for i in range(end, first - 1, -1) if _starts_word(text, i)))


def chunk_matrix(lattice: PieceLattice, text: str, start: int, end: int) -> Matrix:
    """For each state at ``start`` the states at ``end`` that paths through the chunk reach."""
    entries = lattice.states(text, start)
    bits = {state: 1 << i for i, state in enumerate(entries)}
    words = _word_starts(text, start + 1, end)
    near = end - lattice.longest
    if words is None:
        last = {s: b for s, (b, _) in lattice.reach(text, end, bits).items() if s[0] > near}
    else:
        head = lattice.reach(text, words[0], bits)
        passed = 0
        for (place, _), (who, _) in head.items():
            passed |= who if place == words[0] else 0
        last = {s: passed for s in lattice.reach(text, end, {(words[1], None): 1}) if s[0] > near}
    if end == len(text):
        last = {s: b for s, b in last.items() if s[0] == end}
    return {state: [s for s, who in last.items() if who & bit] for state, bit in bits.items()}


def combine(matrices: list[Matrix]) -> Matrix:
    """The matrix of a whole stretch from those of its parts, pair by pair."""
    while len(matrices) > 1:
        pairs = zip(matrices[::2], matrices[1::2])
        joined = [{a: list({c for b in to for c in after.get(b, ())}) for a, to in before.items()} for before, after in pairs]
        matrices = joined + matrices[len(joined) * 2 :]
    return matrices[0]


def border_states(matrices: list[Matrix], entry: State, leave: State | None = None) -> list[State]:
    """The states at all borders of the one whole path from ``entry``, to ``leave`` if it is known."""
    reached = [{entry}]
    for matrix in matrices:
        reached.append({to for state in reached[-1] for to in matrix.get(state, ())})
    path = [leave or next(iter(reached[-1]))]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1])):
        path.append(next(state for state in before if path[-1] in matrix.get(state, ())))
    return path[::-1]


def _written(matrix: Matrix, place: int = 0) -> str:
    """A matrix as text, with its positions moved by ``place``."""
    return json.dumps([[(a + place, p), [(b + place, q) for b, q in to]] for (a, p), to in matrix.items()])


def _read(matrix: str) -> Matrix:
    return {tuple(a): [tuple(b) for b in to] for a, to in json.loads(matrix)}


def encode_chunk(lattice: PieceLattice, text: str, entry: State, leave: State) -> list[int]:
    """Ids of the pieces between two border states."""
    words = _word_starts(text, entry[0], leave[0])
    if words is None:
        return lattice.path(text, entry, leave)
    first, last = words
    ids: list[int] = []
    if entry[0] < first:
        found = lattice.reach(text, first, {entry: 1})
        ids += lattice.path(text, entry, next(s for s in found if s[0] == first))
    ids += lattice.words(text, first, last)
    if leave != (last, None) and leave[0] > last:
        ids += lattice.path(text, (last, None), leave)
    return ids


# Text around a chunk that its border states need; more than twice the longest piece.
MARGIN = 64


def _read_model(spark: SparkSession, model: str):
    with open(model, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def text_chunks(texts: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``(doc_id, row, chunk, part)``: the texts of ``(doc_id, row, text)`` as the model writes them,
    cut into chunks with ``MARGIN`` more characters on both sides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = BLANK + batch["text"][i].as_py().replace(" ", BLANK)
                places = range(0, len(text), chunk)
                parts = pa.array([text[max(at - MARGIN, 0) : at + chunk + MARGIN] for at in places])
                ids = [pa.repeat(batch[name][i], len(places)) for name in ("doc_id", "row")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(range(len(places)), pa.int32()), parts], names=["doc_id", "row", "chunk", "part"])

    return texts.select("doc_id", "row", "text").mapInArrow(run, "doc_id long, row long, chunk int, part string")


def _inner(number: int, part: str, chunk: int) -> tuple[int, int, int]:
    """Start and end of a chunk in its part, and the part's place in the text."""
    place = max(number * chunk - MARGIN, 0)
    start = number * chunk - place
    return start, min(start + chunk, len(part)), place


def spaced_words(data: np.ndarray, texts: np.ndarray) -> Words:
    """The words of texts, each with the blanks before it; together they are the whole text."""
    blank = data == ord(" ")
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    starts[texts[:-1][np.diff(texts) > 0]] = True
    starts = np.flatnonzero(starts)
    return Words(data, texts, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, texts))


def encode_pieces(docs: DataFrame, model: str, chunk: int = CHUNK, group: int = GROUP) -> DataFrame:
    """``(doc_id, chunk, ids)``: the ids of each text, in order of ``chunk``.

    ``model`` is a byte-pair SentencePiece model that the caller's machine can read. The ids of
    a text are those that SentencePiece gives for it. Texts shorter than ``chunk`` characters are
    one row; null and empty texts have one row without ids; repeated rows are encoded one by one.
    """
    content = _read_model(docs.sparkSession, model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(content.value)
        encode = WordIds(lattice.encode)
        for batch in batches:
            for at, data, texts in text_slices(batch.column(1)):
                ids, sizes = encode.of(spaced_words(data, texts))
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sizes)), pa.repeat(pa.scalar(0, pa.int32()), len(sizes)), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                    names=["doc_id", "chunk", "ids"],
                )

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(content.value)
        for batch in _slices(batches):
            found = []
            for number, part in zip(batch["chunk"].to_pylist(), batch["part"].to_pylist()):
                start, end, place = _inner(number, part, chunk)
                found.append(_written(chunk_matrix(lattice, part, start, end), place))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["chunk"], pa.array(found)], names=["row", "chunk", "matrix"])

    def combined(part: pa.Table) -> pa.Table:
        part = part.sort_by("chunk")
        return pa.table({"row": part["row"][:1], "group": part["group"][:1], "whole": [_written(combine([_read(m) for m in part["matrix"].to_pylist()]))]})

    def group_borders(text: pa.Table) -> pa.Table:
        text = text.sort_by("group")
        states = [json.dumps(s) for s in border_states([_read(m) for m in text["whole"].to_pylist()], (0, None))]
        return pa.table({"row": text["row"], "group": text["group"], "entry": states[:-1], "leave": states[1:]})

    def chunk_borders(part: pa.Table) -> pa.Table:
        part = part.sort_by("chunk")
        ends = (tuple(json.loads(part[name][0].as_py())) for name in ("entry", "leave"))
        states = [json.dumps(s) for s in border_states([_read(m) for m in part["matrix"].to_pylist()], *ends)]
        return pa.table({"row": part["row"], "chunk": part["chunk"], "entry": states[:-1], "leave": states[1:]})

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(content.value)
        for batch in _slices(batches):
            ids = []
            for number, part, *ends in zip(*(batch[c].to_pylist() for c in ("chunk", "part", "entry", "leave"))):
                place = _inner(number, part, chunk)[2]
                entry, leave = ((at - place, piece) for at, piece in map(json.loads, ends))
                ids.append(encode_chunk(lattice, part, entry, leave))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["chunk"], pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "chunk", "ids"]
            )

    schema = "doc_id long, chunk int, ids array<int>"
    # The model puts a blank before every text.
    spaced = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text"))
    short = rows.where(F.length("text") < chunk).select("doc_id", spaced.alias("text")).mapInArrow(whole, schema)
    long = rows.where(F.length("text") >= chunk).withColumn("row", F.monotonically_increasing_id())
    long = staged(text_chunks(long, chunk), "text-chunks")
    found = long.select("row", "chunk", "part").repartition("row", "chunk").mapInArrow(matrices, "row long, chunk int, matrix string")
    found = staged(found.withColumn("group", F.floor(F.col("chunk") / group).cast("int")), "chunk-matrices")
    groups = found.groupBy("row", "group").applyInArrow(combined, "row long, group int, whole string")
    groups = groups.groupBy("row").applyInArrow(group_borders, "row long, group int, entry string, leave string")
    borders = found.join(groups, ["row", "group"]).groupBy("row", "group").applyInArrow(chunk_borders, "row long, chunk int, entry string, leave string")
    return short.unionByName(long.join(borders, ["row", "chunk"]).mapInArrow(between, schema))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; chunks of a text join up."""
    content = _read_model(encoded.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto = sentencepiece_model_pb2.ModelProto.FromString(content.value)
        written = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == p.BYTE else p.piece.replace(BLANK, " ").encode() for p in proto.pieces
        ]
        # The model puts a blank before every text, so pieces come a second time without theirs.
        pieces = pa.array(written + [piece.removeprefix(b" ") for piece in written], pa.large_binary())
        for batch in _slices(batches):
            ids = batch["ids"]
            bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            flat = ids.flatten().to_numpy().astype(np.int64)
            flat[bounds[:-1][(np.diff(bounds) > 0) & (batch["chunk"].to_numpy() == 0)]] += len(written)
            # The bytes of all pieces lie behind one another; only the bounds of the texts are new.
            found = pieces.take(pa.array(flat))
            _, places, data = found.buffers()
            places = np.frombuffer(places, dtype=np.int64)[: len(flat) + 1]
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(places[bounds].tobytes()), data])
            try:
                texts = texts.cast(pa.large_string()).cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(run, "doc_id long, chunk int, ids array<int>, text string")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Ids of all documents of a dataset folder, and the texts decoded from them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return decode_pieces(encode_pieces(read_table(spark, root, "documents"), model), model)
