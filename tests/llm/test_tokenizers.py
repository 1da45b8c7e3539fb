"""Byte-level encoding against its reference library, and token alignment against a plain count of all links."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import alignment, bpe, byte_bpe
from tidemark.session import fresh_state_dir

# Made-up strings of what a cut could break: endings, marks, wide and zero characters, special tokens, odd spaces.
PARTS = [*"abAZé'ß.,<|>-=Σσ 1\n\t漢😀́\xa0\x1c\x85　▁\0", "  ", "<|endoftext|>", "<s>", "'s", "'re", "the", "ing", " of", "\r\n"]
ODD = [None, "", " ", "It's  a\ttest", "<|endoftext|> x", "no" * 4000, " " * 300, "a▁b and more", "same text here", "same text here", "x 漢字 y"]


def made_texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(n)]


def in_folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_byte_encoding_equals_the_reference_library(name):
    import tiktoken

    ranks = byte_bpe.read_ranks(in_folder(name))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows, enc = made_texts(5000, 1) + [x or "" for x in ODD], byte_bpe.encoder(in_folder(name))
    for text, ids in zip(rows, enc.encode_texts(pa.array(rows))):
        assert ids == plain.encode_ordinary(text), text
        assert enc.decode(ids) == text.encode()


def test_a_token_that_no_join_reaches_is_used_whole():
    # "abc" is in the vocabulary, but neither "ab" nor "bc" is.
    enc = byte_bpe.ByteEncoder({bytes([b]): b for b in range(256)} | {b"abc": 256, b"de": 257})
    assert enc.encode_texts(pa.array(["abc", "abcde", " abc.de abc", "x.abc"])) == [
        [256], [97, 98, 99, 257], [32, 97, 98, 99, 46, 257, 32, 97, 98, 99], [120, 46, 256]]
    with pytest.raises(ValueError, match="lacks the bytes"):
        byte_bpe.ByteEncoder({b"a": 0})


def test_json_ranks_equal_the_rank_file():
    assert byte_bpe.read_json_ranks(in_folder("byte_bpe_50k.json")) == byte_bpe.read_ranks(in_folder("byte_bpe_50k.tiktoken"))


def test_a_shared_passage_is_encoded_once(monkeypatch):
    enc, new = bpe.Encoder(in_folder("word_bpe_49k.json")), []
    encode = enc._encode_chunks
    monkeypatch.setattr(enc, "_encode_chunks", lambda chunks: new.extend(chunks) or encode(chunks))
    draw = random.Random(5)
    passage = " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 9))) for _ in range(5000))
    texts = [passage, f"Another start, {passage} and another end"]
    for text in texts:
        new.clear()
        ids, _ = enc.encode(pa.array([text]))
        assert ids.tolist() == enc.tokenizer.encode(text, add_special_tokens=False).ids
    # Only the chunks at both ends of the passage differ from those of the first text.
    assert 0 < sum(map(len, new)) < len(passage) / 5


def test_encoded_documents(spark, texts):
    ranks = in_folder("byte_bpe_multi_50k.tiktoken")
    got = sorted(byte_bpe.encode_bytes(texts(ODD), ranks).collect())
    assert len(got) == len(ODD)
    for row, text in zip(got, ODD):
        assert bytes(row.decoded) == (text or "").encode() and row.n_tokens == len(row.ids)
        assert row.ids_sha256 == sha(",".join(map(str, row.ids)).encode()) and row.decoded_sha256 == sha(row.decoded)
    assert byte_bpe.encode_bytes(texts([]), ranks).count() == 0


def links_of(text, a, b):
    """Groups of A and B ids of one text, by the tokenizers themselves; none if the text isn't given back."""
    from tokenizers.pre_tokenizers import ByteLevel

    shown = sorted(ByteLevel.alphabet(), key=lambda c: (ord(c) > 255, ord(c)))
    plain = [b for b in range(256) if chr(b) in shown]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    if not text:
        return []
    first = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if any(b"".join(x for _, x in tokens) != (" " + text).encode() for tokens in (first, second)):
        return []
    ends = [np.cumsum([len(x) for _, x in tokens]).tolist() for tokens in (first, second)]
    groups, shared = defaultdict(lambda: ([], [])), sorted(set(ends[0]) & set(ends[1]))
    for side, tokens in enumerate((first, second)):
        for (i, _), end in zip(tokens, ends[side]):
            groups[next(s for s in shared if s >= end)][side].append(i)
    return [groups[s] for s in shared]


def test_alignment_equals_a_plain_count(spark, texts, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = in_folder("byte_bpe_50k.json"), in_folder("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    draw = random.Random(5)
    words = ["the", "of", "stones", "unbelievably", "walks,", "under.", "Bright"]
    rows = ODD + made_texts(150, 2) + [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    groups = [links_of(x, a, b) for x in rows]
    links = [Counter((x, y) for xs, ys in g for x in xs for y in ys) for g in groups]
    count = Counter(pair for each in links for pair in each)
    top = defaultdict(int)
    for (x, _), n in count.items():
        top[x] = max(top[x], n)
    want = []
    for i, (g, each) in enumerate(zip(groups, links)):
        shown = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in g)
        want.append((i, sum(len(xs) for xs, _ in g), sum(len(ys) for _, ys in g), len(g), each.total(),
                     sum(n for p, n in each.items() if count[p] == top[p[0]]), sum(n * count[p] for p, n in each.items()),
                     sha(shown.encode()) if g else ""))
    assert sum(w[1] > 0 for w in want) > 150
    docs = texts(rows).repartition(3)
    got = alignment.align_documents(docs, *files, f"{fresh_state_dir(spark, 'test')}/index")
    assert sorted(map(tuple, got.collect())) == want
    assert alignment.align_documents(texts([]), *files, f"{fresh_state_dir(spark, 'test')}/index").count() == 0


def test_postings_hold_every_link():
    draw = np.random.default_rng(1)
    n_docs, links = 500, Counter()
    slots, pairs = draw.integers(0, n_docs, 4000), draw.integers(0, 40, 4000) ** 2
    times = draw.integers(1, 9, 4000)
    times[:3] = 200_000
    for key, n in zip(zip(pairs.tolist(), slots.tolist()), times.tolist()):
        links[key] += n
    rows = [pa.RecordBatch.from_pydict({c: v for c, v in x.items()} | {"count": np.ones(len(x["pair"]), np.int64), "top": np.ones(len(x["pair"]), bool)})
            for x in alignment.postings(alignment.entries(slots, pairs, times), n_docs)]
    assert sum(r["n"].to_numpy()[r["plane"].to_numpy() == 0].sum() for r in rows) == len(links)
    names = [c.split()[0] for c in alignment.DOCUMENT.split(", ")]
    docs = pa.table({"slot": np.arange(n_docs), **{c: np.zeros(n_docs, np.int64) for c in names}})
    got = alignment.add_scores(docs, pa.Table.from_batches([r.select(["plane", "n", "docs", "count", "top"]) for r in rows]))
    want = np.zeros(n_docs, np.int64)
    for (_, slot), n in links.items():
        want[slot] += n
    assert got["count_sum"].to_numpy().tolist() == got["n_best"].to_numpy().tolist() == want.tolist()
