"""Normalise chat records from different layouts into a canonical list of turns.

A record's shape is its set of nested field paths, and its fingerprint is the hash of those paths.
Each new shape is matched against the declared layouts, and the result is cached by fingerprint.
To support another dataset, declare a `Layout`; no custom parsing code is needed.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import map_texts

_SHAPE_CACHE_SIZE = 10_000

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_RESULT_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, built by joining the fields at `paths` with a blank line.

    The turn is omitted if all of these fields are null or missing.
    """

    role: str
    paths: Sequence[str]


@dataclass(frozen=True)
class Messages:
    """One turn per message object at `path`. A null role or text becomes an empty string.

    `aliases` maps the layout's role names to canonical ones; unmapped roles are left unchanged.
    """

    path: str
    role: str
    paths: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """Rules for extracting turns from records that contain all `required` paths.

    Paths are dot-separated field names. A `[]` suffix selects the elements of a list.
    """

    name: str
    required: Sequence[str]
    turns: Sequence[Turn | Messages]


_SYSTEM_TURN = Turn("system", ["system", "system_prompt"])
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    turns = [
        _SYSTEM_TURN,
        Turn("user", prompt_paths),
        Turn("assistant", [response_path]),
    ]
    return Layout(name, [prompt_paths[0], response_path], turns)


# Common layouts in public chat and instruction datasets. The first match is used.
LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role"],
        [_SYSTEM_TURN, Messages("messages[]", "role", ["content", "content[].text"])],
    ),
    Layout(
        "from_value",
        ["conversations[].from"],
        [_SYSTEM_TURN, Messages("conversations[]", "from", ["value"], _ROLE_ALIASES)],
    ),
    Layout(
        "parts",
        ["contents[].parts"],
        [Messages("contents[]", "role", ["parts[].text"], {"model": "assistant"})],
    ),
    _prompt_response_layout("instruction_output", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _prompt_response_layout("prompt_response", ["prompt"], "response"),
    _prompt_response_layout("question_answer", ["question"], "answer"),
    Layout("single_turn", ["role"], [Messages("", "role", ["text", "content"])]),
)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Return the paths of all fields in a JSON value, regardless of depth or type."""
    if isinstance(value, list):
        return set().union(*(field_paths(item, f"{prefix}[]") for item in value))
    if not isinstance(value, dict):
        return set()
    children = {
        f"{prefix}.{name}" if prefix else name: child for name, child in value.items()
    }
    return set(children).union(
        *(field_paths(child, path) for path, child in children.items())
    )


def _get_values_at_path(value: object, path: str) -> list:
    matches = [value]
    for segment in filter(None, path.split(".")):
        matches = [
            item.get(segment.removesuffix("[]"))
            for item in matches
            if isinstance(item, dict)
        ]
        if segment.endswith("[]"):
            matches = [
                item for items in matches if isinstance(items, list) for item in items
            ]
    return matches


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with `?`, since JSON allows them but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _text(value: object, paths: Sequence[str]) -> str | None:
    parts = [
        part
        for path in paths
        for part in _get_values_at_path(value, path)
        if isinstance(part, str)
    ]
    return _replace_lone_surrogates("\n\n".join(filter(None, parts))) if parts else None


def _extract_turns(record: object, layout: Layout) -> Iterator[tuple[str, str]]:
    for spec in layout.turns:
        if isinstance(spec, Messages):
            for message in _get_values_at_path(record, spec.path):
                role = _text(message, [spec.role]) or ""
                yield spec.aliases.get(role, role), _text(message, spec.paths) or ""
        elif (text := _text(record, spec.paths)) is not None:
            yield spec.role, text


def _parse_record(text: str) -> tuple[object, list[str]]:
    """Return the parsed JSON record, with numbers kept as strings, and its sorted field paths."""
    try:
        record = json.loads(text, parse_int=str, parse_float=str)
        return record, sorted(map(_replace_lone_surrogates, field_paths(record)))
    except (ValueError, RecursionError):
        return None, []


def _convert_records(record_col: str, layouts: Sequence[Layout]) -> Column:
    layout_cache: dict[str, Layout | None] = {}

    def convert_record(text: str) -> tuple:
        record, paths = _parse_record(text)
        fingerprint = xxhash.xxh3_128_hexdigest("\n".join(paths))
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _SHAPE_CACHE_SIZE:
                layout_cache.clear()
            matches = (
                layout for layout in layouts if set(layout.required).issubset(paths)
            )
            layout_cache[fingerprint] = next(matches, None)
        if layout := layout_cache[fingerprint]:
            return fingerprint, layout.name, list(_extract_turns(record, layout))
        return fingerprint, None, []

    return map_texts(
        lambda texts: pa.array(map(convert_record, texts.to_pylist()), _RESULT_TYPE),
        "fingerprint string, layout string, turns array<struct<role:string,text:string>>",
        record_col,
    )


def to_turns(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Parse the JSON in `record_col` and add `fingerprint`, `layout` and `turns` columns.

    Each turn has a `role` and a `text`. Field order and values do not affect the fingerprint, and
    extra fields do not affect the layout. Null, malformed and unmatched records are retained with
    a null layout and no turns. Rows are neither shuffled nor deduplicated. For a table with nested
    columns, build the record column with `to_json(struct("*"))`.
    """
    converted = _convert_records(record_col, layouts)
    return records_df.withColumns(
        {name: converted[name] for name in _RESULT_TYPE.names}
    )


def summarize_shapes(converted_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Report layout, record count and paths per `to_turns` fingerprint, to find unmapped shapes."""

    def extract_paths(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_record(text)[1] for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    paths = map_texts(extract_paths, "array<string>", "example")
    return (
        converted_df.groupBy("fingerprint", "layout")
        .agg(F.count("*").alias("records"), F.any_value(record_col).alias("example"))
        .select("fingerprint", "layout", "records", paths.alias("paths"))
    )
