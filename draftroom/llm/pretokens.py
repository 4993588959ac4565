"""Vectorized byte-level pre-tokenization: find the word boundaries of a whole batch at once.

A word is a run of letters, digits or other symbols with an optional leading space; an English
contraction such as `'ll`; or whitespace. BPE merges never cross word boundaries.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _DIGIT, _SIGN, _SPACE, _NOT_ASKED = range(5)

# A representative character for each category except whitespace.
_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Finds word boundaries in UTF-8 bytes.

    Character categories depend on the Unicode version, so each code point is classified by the
    `tokenizers` library on first use and the result is cached.
    """

    def __init__(self):
        self._library = ByteLevel(add_prefix_space=False)
        self._kind_of_code = np.full(0x110000, _NOT_ASKED, np.uint8)
        self._kinds_of(np.arange(0x80))

    def word_starts(self, data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of word starts and text ends for offsets 0 through `len(data)`.

        `text_boundaries` is the equivalent mask for whole texts, which are split independently.
        """
        categories = self._byte_kinds(data)
        starts = text_boundaries.copy()
        starts[1:-1] |= categories[1:] != categories[:-1]

        last_space = np.flatnonzero(
            starts[1:] & ~text_boundaries[1:] & (categories == _SPACE)
        )
        starts[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation
        starts[last_space] = True

        apostrophes = np.flatnonzero(starts[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                matches = matches[~text_boundaries[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the category of the character that each byte belongs to."""
        categories = self._kind_of_code[data]
        non_ascii = data >= 0x80
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        categories[non_ascii] = self._kinds_of(codes).repeat(
            2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return categories

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        for code in np.unique(codes[self._kind_of_code[codes] == _NOT_ASKED]).tolist():
            matching_categories = (
                category
                for category, example in _EXAMPLES.items()
                if len(self._library.pre_tokenize_str(example + chr(code))) == 1
            )
            self._kind_of_code[code] = next(matching_categories, _SPACE)
        return self._kind_of_code[codes]
