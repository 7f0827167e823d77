"""Language-agnostic statistics on text structure."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from farelake.functions.columns import ColumnOrName
from farelake.llm.batches import Words, map_texts

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_upper_words": "words in capitals",
    "n_letterless_words": "words without a letter",
    "n_sentences": "words that end in a single full stop, question mark or exclamation mark",
}

_WINDOW_WORDS = 3


def _count_distinct_words(words: Words) -> np.ndarray:
    return np.bincount(words.tally()[0], minlength=words.text_count)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in repeated n-grams, dictionary-encoding word by word to avoid id collisions."""
    starts = np.flatnonzero(
        words.owners[: 1 - _WINDOW_WORDS] == words.owners[_WINDOW_WORDS - 1 :]
    )
    ngram_ids = words.owners[starts]
    for offset in range(_WINDOW_WORDS):
        prefix_keys = pa.array(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        ngram_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    word_mask = np.zeros(len(words.codes), bool)
    word_mask[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return word_mask


def compute_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for a batch of texts, given their pre-split words."""
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    vocabulary = words.vocabulary
    counts = {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": lines.count() - _count_distinct_words(lines),
        "n_repeat_words": words.count(_in_repeated_window(words)),
        "n_lines": lines.count(),
        "n_distinct_words": _count_distinct_words(words),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": words.total(
            pc.match_substring_regex(vocabulary, r"^\PL*$")
        ),
        "n_sentences": words.total(
            pc.match_substring_regex(vocabulary, "[^.?!][.?!]$")
        ),
    }
    return {name: counts[name].astype(np.int64) for name in STATISTICS}


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of exact `STATISTICS` for the full text; all are 0 for null or empty text."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.record_batch(
            compute_statistics(texts, Words.split(texts))
        ).to_struct_array()

    return map_texts(
        compute_batch_statistics, ", ".join(f"{name} long" for name in STATISTICS), text
    )
