"""Helpers for building small synthetic corpora with edge cases for text operators."""

from random import Random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables of two synthetic test languages.
SYLLABLES = {
    "ka": "ka to mi ru sen ho ya ki nu".split(),
    "lo": "el ord ung ßa é bli esch av ö".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "two words",
    "12 + 34 = 46",
    "a b c a b c\na b c a b c\n\n \n \nlast",
    "NUL\x00inside, no\u00a0break\u2003space and\x1cseparator\x85",
    "Ünïcode İ 漢字かな 😀😀 e\u0301 <|endoftext|> they're we'll",
    "x" * 5000,
]


def generate_text(rng: Random, num_words: int, lang: str = "ka") -> str:
    """Generate random sentences in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    punctuated = (
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )
    return "".join(punctuated).strip()


def table(spark, rows, schema):
    """Create a DataFrame from tuples, with at most two partitions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from tuples that start with `doc_id` and `text`."""
    return table(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows for the edge-case texts, a very long text, a duplicate and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(Random(1), 40_000), "said twice"], first_id
        )
    )
    return [*rows, rows[-1], (None, "nobody's text")]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order for comparison."""
    return sorted(map(tuple, rows), key=repr)
