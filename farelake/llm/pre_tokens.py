"""Pre-tokenization that matches the Unicode version used by the tokenizer libraries.

The `regex` package supports a newer Unicode version than they do. A character that is a letter in
`regex` but unassigned in those libraries would shift a pre-token boundary, producing different
token ids from those the model was trained on.
"""

import re
import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# A noncharacter code point, which no Unicode version will assign.
_UNASSIGNED = chr(sys.maxunicode)


@cache
def _compile_newer_unicode_pattern() -> re.Pattern:
    """Compile a pattern matching letters and digits recognised by `regex` but not `tiktoken`."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(alnum_pattern, all_chars))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters", pat_str=alnum_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    tiktoken_chars = encoding.decode(encoding.encode_ordinary(regex_chars))
    code_points = np.setdiff1d(
        *(
            np.fromiter(map(ord, chars), int)
            for chars in (regex_chars + _UNASSIGNED, tiktoken_chars)
        )
    )
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    char_class = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ranges)
    # The leading range rejects most characters and is much faster than the full character class.
    return re.compile(f"[{char_class[0]}-{_UNASSIGNED}](?<=[{char_class}])")


class PreTokenizer:
    """Regex pre-tokenizer. The pattern must match at any position and must not use lookbehind."""

    def __init__(self, pattern: str):
        self.pattern = regex.compile(pattern)
        self._newer = _compile_newer_unicode_pattern()

    def masked(self, text: str) -> str:
        """Mask newer Unicode characters so `pattern` splits correctly, preserving text length."""
        return text if text.isascii() else self._newer.sub(_UNASSIGNED, text)

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens, in order."""
        if (masked_text := self.masked(text)) == text:
            return self.pattern.findall(text)
        return [
            text[slice(*match.span())] for match in self.pattern.finditer(masked_text)
        ]
