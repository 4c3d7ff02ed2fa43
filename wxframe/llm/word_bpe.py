"""Exact encoding and decoding with a word-level BPE vocabulary.

The corpus' most frequent words are encoded once and compiled into a
:class:`~wxframe.llm.word_transducer.WordTransducer`, which every Python
process maps into memory; the remaining words are merged when they occur.
Ids are packed as little-endian 32-bit integers, the form in which token files
are stored.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.frequent import most_frequent
from wxframe.llm.text_arrays import small_slices
from wxframe.llm.word_transducer import WordTransducer
from wxframe.session import materialize

# Words compiled into the transducer; all others are merged when met.
LEXICON_WORDS = 200_000
# Distinct words that a task counts before it hands on their sums.
COUNTED_WORDS = 500_000
# Bytes of text whose words a task holds as strings at once.
SLICE_BYTES = 1 << 20

# What the vocabulary's splitter keeps of a text: English endings, runs of letters, single digits, runs of signs.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> list[str]:
    """The letter by which a byte-level vocabulary writes each byte: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class WordBpe:
    """A vocabulary file with word ends (``</w>``), lower case and no decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocab[c] for c in _byte_letters()]
        self.last = [vocab[c + end] for c in _byte_letters()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token

    def words(self, text: str) -> list[str]:
        """The words of a text; a special token's string stands for itself, case and all."""
        if any(token in text for token in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return [w for part in parts for w in ([part] if part in self.special else self._plain_words(part))]
        return self._plain_words(text)

    @staticmethod
    def _plain_words(text: str) -> list[str]:
        if not text.isascii():
            # letters are lower-cased one by one, so a capital sigma ends no word
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return _WORD.findall(text.lower())

    def merge(self, word: str) -> list[int]:
        """The ids of one word: neighbours are joined in order of rank, then from the left."""
        if word in self.special:
            return [self.special[word]]
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(*self.merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            _, merged, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j < 0 or self.merges.get((ids[i], ids[j]), (0, -1))[1] != merged:
                continue  # one of the two was joined with another neighbour meanwhile
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (ids[left], ids[right]) in self.merges:
                    heapq.heappush(queue, (*self.merges[ids[left], ids[right]], left))
        return [i for i in ids if i >= 0]


Transform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordEncoder:
    """Encodes and decodes columns of whole texts with one vocabulary and one compiled lexicon."""

    def __init__(self, docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS):
        """Read the file ``vocabulary`` and compile up to ``lexicon_words`` of the most frequent words of ``docs``."""
        context = docs.sparkSession.sparkContext
        # a vocabulary has as many entries as its file, whatever the corpus
        self._bpe = bpe = context.broadcast(WordBpe(vocabulary))

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for part in small_slices(batches, "text", SLICE_BYTES):
                for text in part["text"]:
                    counts.update(bpe.value.words(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = [_packed(bpe.value.merge(word)) for word in batch["word"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["word"], pa.array(ids, pa.binary())], ["word", "ids"])

        words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "word string, n long")
        words = materialize(words.groupBy("word").agg(F.sum("n").alias("n")), docs.sparkSession, "word-counts")
        rows = most_frequent(words, "n", lexicon_words).select("word").mapInArrow(merged, "word string, ids binary").toArrow()
        lexicon = {w.encode(): np.frombuffer(i, "<u4").tolist() for w, i in zip(rows["word"].to_pylist(), rows["ids"].to_pylist())}
        self._file = f"lexicon-{uuid.uuid4().hex}"
        path = os.path.join(tempfile.mkdtemp(), self._file)
        WordTransducer.compile(lexicon).save(path)
        context.addFile(path)  # every executor, also one that joins later, fetches its own copy

    def _encoding(self, keep: tuple[str, ...]) -> Transform:
        bpe, file = self._bpe, self._file

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = WordTransducer.load(SparkFiles.get(file))
            merge = lru_cache(100_000)(lambda word: _packed(bpe.value.merge(word)))
            for part in small_slices(batches, "text", SLICE_BYTES):
                words, ends = [], [0]
                for text in part["text"]:
                    words += bpe.value.words(text.as_py() or "")
                    ends.append(len(words))
                coded = pa.array(words, pa.large_string()).dictionary_encode()
                distinct = coded.dictionary
                at = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
                data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
                places = lexicon.find(data, at[:-1], at[1:]).tolist()
                ids = [lexicon.packed(place) if place >= 0 else merge(word) for place, word in zip(places, distinct.to_pylist())]
                each = pa.array(ids, pa.binary()).take(coded.indices)
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), b"")
                yield pa.RecordBatch.from_arrays([*[part[f"kept_{i}"] for i in range(len(keep))], joined], [*keep, "ids"])

        return encoded

    def _decoding(self) -> Transform:
        bpe = self._bpe

        def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens = pa.array(bpe.value.tokens, pa.string())
            for part in small_slices(batches, "ids", SLICE_BYTES):
                packed = part["ids"].fill_null(b"").cast(pa.large_binary())
                at = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
                ids = np.frombuffer((packed.buffers()[2] or b"")[at[0] : at[-1]], "<u4")
                each = tokens.take(pa.array(ids))
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array((at - at[0]) // 4, pa.int32()), each), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

        return decoded

    def encode(self, docs: DataFrame, *keep: str) -> DataFrame:
        """The columns ``keep`` and ``ids``, the packed ids of each whole ``text``; a null text has none."""
        return _texts(docs, keep).mapInArrow(self._encoding(keep), _schema(docs, keep) + "ids binary")

    def decode(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the packed ``ids`` written out as ``decoded``: token strings with single blanks between them."""
        return rows.mapInArrow(self._decoding(), _schema(rows, rows.columns) + "decoded string")

    def round_trip(self, docs: DataFrame, *keep: str) -> DataFrame:
        """:meth:`encode`, then :meth:`decode`, by the same Python processes, so that only half as many are needed."""
        encoded, decoded = self._encoding(keep), self._decoding()
        return _texts(docs, keep).mapInArrow(lambda batches: decoded(encoded(batches)), _schema(docs, keep) + "ids binary, decoded string")


def _texts(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    return docs.select(*[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)], F.col("text").cast("string").alias("text"))


def _schema(rows: DataFrame, columns: Sequence[str]) -> str:
    return "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in columns)


def token_count(ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
