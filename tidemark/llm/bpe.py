"""Byte-pair encoding that encodes text shared by many documents once.

Texts are cut into chunks where a rolling hash of the last bytes says so, so equal passages are cut
alike wherever they stand. Each distinct chunk is encoded once and its ids are reused; a chunk that is new is put
together from words, most of which were met in other chunks. A cut may fall
inside a word; then the join is repaired: the text around the cut is encoded again, from the last white
space before it to the next one after it. There the new ids agree exactly with those of the whole text,
since the tokenizers that this module accepts drop white space and never join text across it.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.texts import table

# A chunk ends where the hash of its last bytes is 0 modulo this; the mean length in bytes, some 40 words.
MEAN_CHUNK = 256
# The same within a chunk that wasn't met yet: nearly every word then is a piece of its own.
WORD_CHUNK = 2
# Bytes that the rolling hash covers.
HASH_WINDOW = 4
# Bytes of text encoded at a time, and distinct chunks and words after which a worker keeps only those that it still meets.
BATCH_BYTES = 4_000_000
KEPT_CHUNKS = 100_000
KEPT_WORDS = 300_000

_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; tasks of one worker share it and its kept ids."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def pieces(data: np.ndarray, starts: np.ndarray, mean_chunk: int = MEAN_CHUNK, marks: str = "") -> np.ndarray:
    """Ends of the pieces that are encoded separately, for texts laid end to end in ``data``.

    ``starts`` are the texts' first bytes. Every content-defined cut inside a word makes a piece of that
    word (the repaired join); the text between two repaired joins is the rest of a chunk. A piece also
    ends between an ASCII letter and one of ``marks``, which the tokenizer never joins to it.
    """
    white = (data == 32) | ((data >= 9) & (data <= 13))
    rolling = np.zeros(len(data), np.uint32)
    for back in range(min(HASH_WINDOW, len(data))):
        rolling[back:] += data[: len(data) - back].astype(np.uint32) * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    cuts = np.flatnonzero(rolling % np.uint32(mean_chunk) == 0)
    gaps = np.flatnonzero(white)
    # The join of a cut reaches from the white space before it to the white space after it.
    place = np.searchsorted(gaps, cuts)
    left = gaps[place[place > 0] - 1]
    right = gaps[place[place < len(gaps)]]
    ends = np.zeros(len(data) + 1, bool)
    for part in (left, right, starts[starts > 0], len(data)):
        ends[part] = True
    if marks:
        mark, letter = np.zeros(256, bool), np.zeros(256, bool)
        mark[list(marks.encode())] = letter[list((ascii_lowercase + ascii_uppercase).encode())] = True
        ends[1:-1] |= letter[data[:-1]] & mark[data[1:]]
    ends[0] = False
    return np.flatnonzero(ends)


class Kept:
    """Ids of texts that were encoded before: those of text i are ``ids[ends[i]:ends[i + 1]]``."""

    def __init__(self, most: int):
        self.most = most
        self.places: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def look_up(self, data: np.ndarray, ends: np.ndarray, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of ``data`` that end at ``ends``, in one array, and where each one's begin and end.

        ``encode`` is called once, with the different pieces that aren't known yet.
        """
        cut = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data))
        distinct = cut.dictionary_encode()
        texts = distinct.dictionary.to_pylist()
        if len(self.places) > self.most:
            self._keep(texts)
        if new := [x for x in texts if x not in self.places]:
            self._add(new, *encode(new))
        order = np.fromiter(map(self.places.__getitem__, texts), np.int64, len(texts))[distinct.indices.to_numpy()]
        known = np.array(self.ends)
        each = pa.LargeListArray.from_arrays(known, np.array(self.ids))
        return each.take(pa.array(order)).flatten().to_numpy(), np.concatenate([[0], np.cumsum(np.diff(known)[order])])

    def _add(self, texts: list[str], ids: np.ndarray, upto: np.ndarray) -> None:
        self.places.update(zip(texts, range(len(self.places), len(self.places) + len(texts))))
        self.ends.frombytes((upto[1:] + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def _keep(self, texts: list[str]) -> None:
        """Forget all but these texts."""
        places, ids, ends = self.places, self.ids, self.ends
        self.places, self.ids, self.ends = {}, array("I"), array("q", [0])
        for x in texts:
            if x in places:
                self.places[x] = len(self.places)
                self.ids.extend(ids[ends[places[x]]: ends[places[x] + 1]])
                self.ends.append(len(self.ids))


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, truncation and padding off."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._whole("a b\t\n c") != [i for x in "abc" for i in self._whole(x)]:
            raise ValueError(f"{path}: the tokenizer keeps white space, so chunks cannot be joined at it")
        # A word of ASCII letters reaches the model as it is but for its case, if the whole tokenizer says so for a sample.
        sample = ["The", "unbelievably", "Zqxj"]
        self.plain = all(self._word(w) == self._whole(w) for w in sample)
        # Punctuation that is split from a letter before it. An apostrophe may begin an ending such as 's, and no special token may be cut.
        joined = "'" + "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(p for p in punctuation if p not in joined and all(
            self._whole(w + p + after) == self._whole(w) + self._whole(p + after) for w in sample for after in ("", "s", p)))
        self.chunks, self.words = Kept(KEPT_CHUNKS), Kept(KEPT_WORDS)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.lower())]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids end. NULL counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        if not len(texts) or bounds[0] == bounds[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]: bounds[-1]]
        bounds = bounds - bounds[0]
        ends = pieces(data, bounds[:-1][np.diff(bounds) > 0])
        ids, upto = self.chunks.look_up(data, ends, self._encode_chunks)
        return ids, upto[np.searchsorted(ends, bounds[1:], "left") + (bounds[1:] > 0)]

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks that weren't met yet, and where each one's begin and end. Words met in other chunks aren't encoded again."""
        text = "".join(chunks).encode()
        bounds = np.concatenate([[0], np.cumsum(np.fromiter((len(x) if x.isascii() else len(x.encode()) for x in chunks), np.int64, len(chunks)))])
        data = np.frombuffer(text, np.uint8)
        ends = pieces(data, bounds[:-1], WORD_CHUNK, self.marks)
        ids, upto = self.words.look_up(data, ends, self._encode_words)
        return ids, upto[np.concatenate([[0], np.searchsorted(ends, bounds[1:]) + 1])]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = [[]] * len(words)
        rest = []
        for i, x in enumerate(words):
            word = x.strip(" \n")
            if self.plain and word.isascii() and word.isalpha():
                found[i] = self._word(word)
            else:
                rest.append(i)
        for at in range(0, len(rest), 10_000):
            part = rest[at: at + 10_000]
            for i, e in zip(part, self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)):
                found[i] = e.ids
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        return np.fromiter(chain.from_iterable(found), np.uint32, int(upto[-1])), upto

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def in_parts(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text; a longer text gets a batch of its own."""
    for batch in batches:
        size = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()  # idle workers stay beside those of later stages


def encode_documents(docs: DataFrame, tokenizer: str, ids: bool = True, decoded: bool = True) -> DataFrame:
    """Encode the ``text`` of each row of ``docs`` and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8); with ``ids`` the ids and with ``decoded`` the decoded text too. A
    NULL or empty text has no tokens. Repeated rows each get a row; other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids + ", decoded string" * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in in_parts(batches, "text"):
            all_ids, ends = enc.encode(batch["text"])
            each = np.split(all_ids, ends[:-1])
            texts = [enc.decode(x) for x in each]
            sha = [[hashlib.sha256(x).hexdigest() for x in column] for column in
                   ((x.astype("<u4").tobytes() for x in each), (x.encode() for x in texts))]
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(map(len, each), pa.int64()), *map(pa.array, sha)]
            columns += [pa.array([x.astype(np.int32) for x in each], pa.list_(pa.int32()))] * ids + [pa.array(texts, pa.string())] * decoded
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return encode_documents(table(spark, data_dir, "documents"), tokenizer_file(), ids=False, decoded=False)
