"""Token ids of documents in ORC files, written and read by many tasks at once.

Documents are put into ascending ``doc_id`` order over all files. ORC keeps the ids as
run-length encoded integers; row indexes and a Bloom filter on ``doc_id`` let a lookup skip
files, stripes and row groups. Each stripe can be read by a task of its own.
"""

from __future__ import annotations

import gc
import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm.words import Words, find_words, text_slices
from cairn.sinks.workspace import fresh_folder, staged
from cairn.tables import read_table

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "compression": "zstd",
}
# Words that tell whether a tokenizer folds case and sets punctuation apart.
PROBES = ["Harbour,", "harbour", "TALL.", "a,", "I", "Über", "forêt,", "ÎLE", "часы"]
# Letters whose lower case is more than one letter or depends on their place in a word.
CASE_BY_PLACE = {"\u0130", "\u03a3"}
# Byte-level vocabularies write bytes without a visible Latin-1 character as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
# Token ids kept for words already seen by a task.
MAX_KEPT_IDS = 8_000_000


class WordIds:
    """Token ids of whole texts, by encoding each different word once.

    Right for tokenizers that drop blanks and never join characters across them.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, dtype=np.uint64)
        self._starts = np.empty(0, dtype=np.int64)
        self._sizes = np.empty(0, dtype=np.int64)
        self._ids = np.empty(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        # The collector would go over all kept ids again and again while new ones are made.
        collecting = gc.isenabled()
        gc.disable()
        try:
            found = self._encode(words)
        finally:
            if collecting:
                gc.enable()
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        new = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum()))
        self._ids = np.concatenate([self._ids, new])
        every = np.concatenate([self._hashes, hashes])
        order = np.argsort(every)
        self._hashes = every[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._sizes = np.concatenate([self._sizes, sizes])[order]

    def __call__(self, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        return self.of(find_words(data, texts))

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of given words in a row, and how many those of each text have."""
        different, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._ids) > MAX_KEPT_IDS:
            self._forget()
        at = np.searchsorted(self._hashes, different)
        new = np.ones(len(different), dtype=bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != different[inside]
        if new.any():
            raw = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(different[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self._hashes, different)
        starts, sizes = self._starts[at][which], self._sizes[at][which]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, words.sums(sizes)


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[Sequence[int]]]:
    """Encode words with ``tokenizer``, which spends most of its time on normalising and
    splitting. A word of composed letters, with a full stop or comma at most, needs neither if
    the tokenizer folds case, sets punctuation apart and works on bytes; such words go straight
    to its model."""
    tokenize = tokenizer.model.tokenize

    def whole(words: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    known: dict[str, tuple[int, ...]] = {}

    def plain(letters: str) -> tuple[int, ...]:
        written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = known[letters] = tuple([token.id for token in tokenize(written)])
        return ids

    marks = {mark: plain(mark) for mark in ".,"}

    def encode(words: list[str]) -> list[Sequence[int]]:
        found, rest = [], []
        for word in words:
            mark = marks.get(word[-1])
            letters = word[:-1] if mark else word
            if letters.isalpha() and (letters.isascii() or is_normalized("NFC", letters) and CASE_BY_PLACE.isdisjoint(letters)):
                letters = letters.lower()
                ids = known.get(letters) or plain(letters)
                found.append(ids + mark if mark else ids)
            else:
                rest.append(len(found))
                found.append(())
        for i, ids in zip(rest, whole([words[i] for i in rest])):
            found[i] = ids
        return found

    return encode if [*map(list, encode(PROBES))] == whole(PROBES) else whole


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids)`` in the row order of ``docs``; the end id closes every document.

    ``vocabulary`` is a tokenizers file that the caller's machine can read; its content is
    sent to the tasks.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(content.value)
        encode = WordIds(word_encoder(tokenizer))
        for batch in batches:
            for at, data, texts in text_slices(batch.column(1)):
                ids, sizes = encode(data, texts)
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, END_ID)
                offsets = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sizes)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                    names=["doc_id", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> str:
    """Encode ``docs`` into ORC files at ``path``: ``(position, doc_id, ids)``.

    ``position`` grows with ``doc_id`` over all files; its high bits number the file. Texts,
    which are smaller than their ids, are what is sorted. A null text has only the end id;
    rows without an id come first; rows with the same id follow one another by text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = encode_documents(ordered, vocabulary).select(F.monotonically_increasing_id().alias("position"), "doc_id", "ids")
    encoded.write.options(**ORC_OPTIONS).orc(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents at ``path``; a filter on ``doc_id`` prunes files, stripes and row groups."""
    return spark.read.schema("position long, doc_id long, ids array<int>").orc(path)


def token_digests(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each stored document: ids before it in all
    files, its own ids, and the CRC-32 of these as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            offsets = ids.offsets.to_numpy()
            raw = ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["position", "doc_id", "n_tokens", "ids_crc32"],
            )

    digests = tokens.select("position", "doc_id", "ids").mapInArrow(run, "position long, doc_id long, n_tokens long, ids_crc32 long")
    digests = staged(digests.withColumn("file", F.shiftright("position", 33)), "token-digests")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = digests.groupBy("file").agg(F.sum("n_tokens").alias("all"))
    files = files.select("file", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return digests.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents of a dataset folder as token files, and digest what they hold."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    path = write_token_files(read_table(spark, root, "documents"), vocabulary, fresh_folder(spark, "token-files"))
    return token_digests(read_token_files(spark, path))
