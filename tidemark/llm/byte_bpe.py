"""Byte-level byte-pair encoding, by a sentencepiece model that is written straight from the vocabulary.

A vocabulary of byte strings with ranks says which neighbours join first. The same rule is what a
sentencepiece BPE model follows when each byte is one character, a piece's score is its negative rank and
normalisation changes nothing. So the model needs no training: its pieces are the vocabulary. Texts are
split into pre-tokens by a pattern, the model encodes each pre-token by itself, and decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.bpe import in_parts, tokenizer_file
from tidemark.llm.chunks import space_chunks
from tidemark.llm.texts import table

# Pre-tokens: endings such as 's, letters, digits or other marks with the space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A letter run that the pattern leaves whole, told without it: letters of ASCII and Latin-1 to Latin Extended-B.
ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
# A character that stands for no byte, put between pre-tokens that are encoded in one call, and how many those are.
BREAK, JOINED = "\u0101", 1000
# Bytes of text that are encoded together. A chunk that recurs in them is encoded once.
BLOCK_BYTES = 8_000_000
# Distinct chunks after which a worker starts to keep them anew.
KEPT_CHUNKS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def read_json_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a byte-level BPE in the tokenizers library's JSON format, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    # Printable bytes stand for themselves there; the others, in order, for the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in saved["added_tokens"]}
    vocabulary = saved["model"]["vocab"]
    joins = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in saved["model"]["merges"]]
    if joins != sorted(joins):
        raise ValueError(f"{path}: ids don't follow the order of the merges, so they are no ranks")
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


def characters(data: bytes) -> str:
    """Each byte as one character: that of the same number, but for 0, which a piece may not hold."""
    return data.decode("latin-1").replace("\0", "\u0100")


def model_of(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i`` is the token of rank ``i``, each byte as one character."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=characters(token), score=-rank)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.vocab_size, trainer.unk_id = trainer.BPE, len(model.pieces), len(vocabulary)
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class ByteEncoder:
    """Encodes by ``ranks``, which number the tokens from 0 without gaps and hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.tokens = sorted(ranks, key=ranks.get)
        if [ranks[t] for t in self.tokens] != list(range(len(ranks))):
            raise ValueError("the ranks of the vocabulary have gaps or repeat")
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.split = regex.compile(pattern).findall
        self.model = SentencePieceProcessor(model_proto=model_of(self.tokens))
        # A pre-token that is itself a token gets that id, even if no chain of joins leads to it.
        alone = self.model.encode(list(map(characters, self.tokens)), num_threads=1)
        self.unreached = {t for i, (t, ids) in enumerate(zip(self.tokens, alone)) if ids != [i]}
        self.ranks = ranks
        self._forget()

    def _forget(self) -> None:
        """Keep no chunks. The ids of the chunk at place i are ``ids[ends[i]:ends[i + 1]]``."""
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens in one array, and how many each has."""
        raw = [x.encode() for x in pretokens]
        marked = [characters(x) + BREAK for x in raw]
        # No piece holds the break, so nothing joins across it, and one call encodes many pre-tokens.
        parts = ["".join(marked[i: i + JOINED]) for i in range(0, len(marked), JOINED)]
        flat = np.fromiter(chain.from_iterable(self.model.encode(parts, num_threads=1)), np.int32)
        ends = np.flatnonzero(flat == len(self.tokens))
        sizes = np.diff(ends, prepend=-1) - 1
        flat = np.delete(flat, ends)
        if self.unreached and any(x in self.unreached for x in raw):
            each = [np.array([self.ranks[x]], np.int32) if x in self.unreached else ids for x, ids in zip(raw, np.split(flat, np.cumsum(sizes)[:-1]))]
            flat, sizes = np.concatenate(each), np.array(list(map(len, each)))
        return flat, sizes

    def _keep(self, chunks: list[str]) -> None:
        """Encode these chunks, which aren't kept yet, and keep their ids."""
        pretokens, counts = [], []
        for x in chunks:
            parts = (x,) if ONE_WORD(x) else self.split(x)
            pretokens += parts
            counts.append(len(parts))
        flat, sizes = self.encode(pretokens)
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks))))
        upto = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        self.ids, self.ends = np.concatenate([self.ids, flat]), np.concatenate([self.ends, self.ends[-1] + upto])

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids end. Chunks that recur are encoded once and kept."""
        chunks, order, ends = space_chunks(texts, marks=True)
        if not chunks:
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        if len(self.places) > KEPT_CHUNKS:
            self._forget()
        if new := [x for x in chunks if x not in self.places]:
            self._keep(new)
        places = np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))[order]
        flat = pa.LargeListArray.from_arrays(self.ends, self.ids).take(pa.array(places)).flatten().to_numpy()
        return flat, np.concatenate([[0], np.cumsum(np.diff(self.ends)[places])])[ends]

    def encode_texts(self, texts: pa.Array) -> list[list[int]]:
        """Ids of each text."""
        flat, ends = self.encode_all(texts)
        return [x.tolist() for x in np.split(flat, ends[:-1])] if len(ends) else []

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def encoder(path: str) -> ByteEncoder:
    """This process's encoder for a rank file."""
    return ByteEncoder(read_ranks(path))


def encode_bytes(docs: DataFrame, ranks: str, ids: bool = True, decoded: bool = True) -> DataFrame:
    """Encode the ``text`` of each row of ``docs`` by the rank file ``ranks`` and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas) and decoded_sha256 (of the decoded
    bytes); with ``ids`` the ids and with ``decoded`` the decoded bytes too. A NULL or empty text has no tokens,
    strings of special tokens are plain text, and a text of any length is encoded whole. Repeated rows each get a
    row, an empty table gives none, and other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids + ", decoded binary" * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        decimal = [str(i) for i in range(len(bpe.tokens))]
        for batch in in_parts(batches, "text", BLOCK_BYTES):
            each = bpe.encode_texts(batch["text"])
            back = [bpe.decode(x) for x in each]
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(map(len, each), pa.int64()),
                       pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in each], pa.string()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in back], pa.string())]
            columns += [pa.array(each, pa.list_(pa.int32()))] * ids + [pa.array(back, pa.binary())] * decoded
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def byte_encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, by a byte-level vocabulary for many languages."""
    ranks = tokenizer_file(name="byte_bpe_multi_50k.tiktoken")
    return encode_bytes(table(spark, data_dir, "documents"), ranks, ids=False, decoded=False)
