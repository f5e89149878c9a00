"""Token ids of many texts, from a tokenizer of the `tokenizers` library."""

import os
import re
from array import array
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from yearbook.llm.words import (
    iter_chunk_slices,
    is_space,
    sizes_to_offsets,
    get_text_buffers,
)

_MAX_KNOWN_IDS = 2**23
_PIECES_PER_CALL = 500

# No piece holds white space, so a token made of it can tell where each piece's ids end.
_DIVIDER = "\n"
_PUNCTUATION = ".,;:!?#$%&*"
_IS_PUNCTUATION = np.array([chr(byte) in _PUNCTUATION for byte in range(256)])


def _normalise_text(tokenizer: Tokenizer, text: str) -> str:
    return tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer drops white space, parts words from punctuation, and at most lower-cases plain letters."""
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    if tokenizer.pre_tokenizer is None or any(
        re.search(rf"[\s{_PUNCTUATION}]|\A[A-Za-z]+\Z", text) for text in added
    ):
        return False
    if any(
        len(tokenizer.pre_tokenizer.pre_tokenize_str(end + mark)) != 2
        for end in "aé"
        for mark in _PUNCTUATION
    ):
        return False
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
        _normalise_text(tokenizer, f" a,\n\tb.\v\f\r {ascii_letters}")
    )
    words = ascii_letters, ascii_letters.lower()
    return [piece for piece, _ in pieces] in [
        ["a", ",", "b", ".", word] for word in words
    ]


def _find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cut texts before each run of white space, and between a letter of ASCII or Latin-1 and punctuation."""
    space = is_space(data)
    is_cut = np.ones(len(data) + 1, bool)
    is_cut[1:-1] = space[1:] & ~space[:-1]
    marks = np.flatnonzero((data > ord(" ")) & (data < ord("A")))
    marks = marks[_IS_PUNCTUATION[data[marks]]]
    last = data.take(marks - 1, mode="clip")
    lead = data.take(marks - 2, mode="clip")
    # In UTF-8 the letters of Latin-1 start with C3, and so do only the signs for times (97) and division (B7).
    is_cut[
        marks[
            ((last | 0x20) - np.uint8(ord("a")) < 26)
            | (lead == 0xC3) & (last | 0x20 != 0xB7)
        ]
    ] = True
    is_cut[offsets] = True
    return np.flatnonzero(is_cut)


class Encoder:
    """Gives the ids of `Tokenizer.encode` without special tokens added, never truncated or padded.

    Many tokenizers drop white space and part letters from punctuation before they look at a word. A text's ids are
    then those of its pieces, end to end, so each distinct piece is encoded once and remembered, up to a fixed amount.
    Words of plain letters need no normalising or splitting, and go straight to the tokenizer's model. Other tokenizers
    get whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core, so the library's threads would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.works_by_piece = _supports_piecewise_encoding(self.tokenizer)
        if self.works_by_piece:
            self.lower_cases = _normalise_text(self.tokenizer, "A") == "a"
            self.model_alone = Tokenizer(self.tokenizer.model)
            for tokenizer in (self.tokenizer, self.model_alone):
                tokenizer.add_tokens([AddedToken(_DIVIDER, normalized=False)])
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.known_ids, self.known_offsets = array("I"), array("q", [0])

    def _learn(self, new: pa.Array, tokenizer: Tokenizer) -> None:
        """Encode pieces many at a time, as one text. The library is twice as fast if it need not track offsets."""
        for first in range(0, len(new), _PIECES_PER_CALL):
            text = (
                _DIVIDER.join(
                    new[first : first + _PIECES_PER_CALL].to_numpy(zero_copy_only=False)
                )
                + _DIVIDER
            )
            found = np.array(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                np.uint32,
            )
            divides = found == tokenizer.token_to_id(_DIVIDER)
            self.known_offsets.frombytes(
                (len(self.known_ids) + np.cumsum(~divides)[divides]).tobytes()
            )
            self.known_ids.frombytes(found[~divides].tobytes())
        self.known = pa.concat_arrays([self.known, new])

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece among the known ones, after learning those that are new."""
        if len(self.known_ids) > _MAX_KNOWN_IDS:
            self._forget()
        padded = pieces.dictionary_encode()
        bare = pc.ascii_ltrim_whitespace(padded.dictionary)
        if self.lower_cases:
            bare = pc.if_else(pc.ascii_is_alpha(bare), pc.ascii_lower(bare), bare)
        bare = bare.dictionary_encode()
        # The known pieces are looked up among the chunk's, whose hash table is far smaller.
        places = pc.index_in(self.known, value_set=bare.dictionary)
        numbers = np.full(len(bare.dictionary), -1)
        numbers[places.drop_null().to_numpy()] = pc.indices_nonzero(
            places.is_valid()
        ).to_numpy()
        is_plain = pc.ascii_is_alpha(bare.dictionary).to_numpy(zero_copy_only=False)
        for tokenizer, is_for_it in (
            (self.model_alone, is_plain),
            (self.tokenizer, ~is_plain),
        ):
            new = np.flatnonzero((numbers < 0) & is_for_it)
            numbers[new] = len(self.known) + np.arange(len(new))
            self._learn(bare.dictionary.take(new), tokenizer)
        return numbers.take(bare.indices.to_numpy()).take(padded.indices.to_numpy())

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_text_buffers(texts)
        cuts = _find_piece_offsets(data, offsets)
        numbers = self._numbers(
            pa.LargeStringArray.from_buffers(
                len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
            )
        )
        firsts = np.take(self.known_offsets, numbers)
        sizes = np.take(self.known_offsets, numbers + 1) - firsts
        starts = sizes_to_offsets(sizes)
        sources = np.repeat(firsts - starts[:-1], sizes)
        sources += np.arange(len(sources))
        return np.take(self.known_ids, sources), starts[np.searchsorted(cuts, offsets)]

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (texts[chunk].to_pylist() for chunk in iter_chunk_slices(texts))
        encodings = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encodings)
        ]
        return np.concatenate(ids), sizes_to_offsets([len(one) for one in ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts end to end, with `end_id` after each text, and how many each text has."""
        ids, offsets = (
            self._by_piece(texts) if self.works_by_piece else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
