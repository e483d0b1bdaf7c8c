r"""Pre-tokenization for byte-level BPE: split texts into pieces that merges cannot cross.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Whether
a piece starts at a character depends only on nearby characters, so all boundaries are found with vectorised operations.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex

from terrasift.llm.hashing import RaggedArray

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers added after Unicode 16. The ``tokenizers`` library uses that version, so it treats them as symbols.
NEWER_UNICODE_RANGES = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


class Pretokenizer:
    def __init__(self):
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.full(len(all_chars), _SIGN, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = char_class
        for first, _, last in (
            hex_range.partition("-") for hex_range in NEWER_UNICODE_RANGES.split()
        ):
            self._kinds[int(first, 16) : int(last or first, 16) + 1] = _SIGN

    def split(
        self, texts: Sequence[str], is_atomic: Sequence[bool]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 pieces of all texts and the piece count per text. Texts flagged ``is_atomic`` are not split."""
        # Append a sentinel to mark the end of the last text.
        joined = "".join(texts) + "\0"
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = self._kinds[code_points]
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[0] = is_text_start[np.cumsum(lengths)] = True

        is_piece_start = np.append(True, char_classes[1:] != char_classes[:-1])
        # The last whitespace character before a word is its own piece, unless it is a plain space, which prefixes the word.
        precedes_word = (
            (char_classes[:-1] == _SPACE) & is_piece_start[1:] & ~is_text_start[1:]
        )
        is_piece_start[:-1] |= precedes_word
        is_piece_start[1:] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(
            (code_points == ord("'")) & (is_piece_start | is_text_start)
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_piece_start[:-1] &= ~np.repeat(is_atomic, lengths)
        is_piece_start |= is_text_start

        utf8_bytes = joined.encode()
        is_start_byte = np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        is_start_byte[is_start_byte] = is_piece_start
        offsets = np.flatnonzero(is_start_byte).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)],
        )
        return pieces, np.array(
            [
                np.count_nonzero(start_mask)
                for start_mask in RaggedArray(is_piece_start, lengths).lists()
            ]
        )
