"""Cuts texts where no tokenizer joins them, so that each distinct chunk of a block is tokenized once."""

from __future__ import annotations

from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa

# First bytes of the characters among which the non-ASCII white space lies. After them no cut is made.
_WIDE_SPACE_2 = (0xC2,)
_WIDE_SPACE_3 = (0xE1, 0xE2, 0xE3)
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[list(ascii_letters.encode())] = True
# An apostrophe may begin an ending such as 's.
_MARK[list(punctuation.replace("'", "").encode())] = True


def space_chunks(texts: pa.Array, marks: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct chunks of the texts, the chunks' numbers in order, and where each text's numbers end.

    A chunk runs from a space that follows other text to the next such space. Byte-pair tokenizers that split
    at white space, or whose pieces hold spaces only in front, never make a token across such a cut. With
    ``marks``, for tokenizers that split words from punctuation, a chunk also ends between an ASCII letter and
    a mark. NULL counts as empty, and an empty text has no chunks.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if bounds[0] == bounds[-1]:
        return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]: bounds[-1]]
    bounds = bounds - bounds[0]
    white = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & ~white[:-1]
    at = np.flatnonzero(cut)
    cut[at[np.isin(data[at - 2], _WIDE_SPACE_2) | np.isin(data[at - 3], _WIDE_SPACE_3)]] = False
    if marks:
        cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cut[bounds] = True
    starts = np.flatnonzero(cut)
    chunks = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    known = chunks.dictionary_encode()
    return known.dictionary.to_numpy(zero_copy_only=False).tolist(), known.indices.to_numpy().astype(np.int64), np.searchsorted(starts, bounds[1:])
