"""SQL expressions for extracting typed values from JSON parsed as Spark variants.

The feeds quote numbers and ids inconsistently. Each accessor accepts both quoted and unquoted
forms, and returns null if the value is missing, null or of the wrong type.
"""

from hashmark.functions import sql

# Only JSON objects cast to this type, and the cast copies none of their fields.
_ANY_OBJECT = "struct<_: boolean>"

# Accept only standard JSON, with strings and numbers of any length.
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# The parser's key length limit is not configurable, so longer keys are replaced by their SHA-256.
MAX_KEY_LENGTH = 50_000
_HAS_LONG_STRING = rf'(?<!\\)"(?:[^"\\]|\\.){{{MAX_KEY_LENGTH // 2}}}+'
_STRING_OR_OTHER = r'(?s)"(?:[^"\\]++|\\.)*+"?(?:[ \t\r\n]*+:)?|[^"]++'


def _from_json(text: str, schema: str) -> str:
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in PARSER_OPTIONS.items()
    )
    return f"from_json({text}, '{schema}', map({options}))"


def _shorten_long_keys(text: str) -> str:
    key = _from_json(
        "concat('[', left(piece, length(piece) - 1), ']')", "array<string>"
    )
    too_long = f"octet_length(encode(key, 'UTF-16BE')) > {2 * MAX_KEY_LENGTH}"
    digest = sql.bind_once(
        "key", f"get({key}, 0)", f"CASE WHEN {too_long} THEN sha2(key, 256) END"
    )
    token = f"""CASE WHEN octet_length(piece) > {MAX_KEY_LENGTH} AND piece LIKE '"%:'
        THEN coalesce('"' || {digest} || '":', piece) ELSE piece END"""
    tokens = f"transform(regexp_extract_all({text}, r'{_STRING_OR_OTHER}', 0), piece -> {token})"
    needs_scan = f"octet_length({text}) > {MAX_KEY_LENGTH} AND {text} RLIKE r'{_HAS_LONG_STRING}'"
    return f"if({needs_scan}, array_join({tokens}, ''), {text})"


def read(text: str, schema: str) -> str:
    """Parse JSON text using ``schema``. Unlike variants, maps preserve key order."""
    return _from_json(_shorten_long_keys(text), schema)


def parse(text: str) -> str:
    """Parse text as a variant, returning null unless the entire text is valid JSON.

    Spark stops after the first complete value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if the text contains exactly one value.
    """
    wrapped = f"concat('[', {_shorten_long_keys(text)}, ',', xxhash64({text}), ']')"
    sentinel_matches = f"try_cast(get(sealed, 1) AS bigint) = xxhash64({text})"
    value = f"CASE WHEN {sentinel_matches} THEN sealed[0] END"
    return sql.bind_once("sealed", _from_json(wrapped, "array<variant>"), value)


def has_object_at(text: str, *keys: str) -> str:
    """Return true if the text is valid JSON with an object at path ``keys``, otherwise false."""
    path = ".".join(["$", *keys])
    return f"(try_variant_get({parse(text)}, '{path}', '{_ANY_OBJECT}') IS NOT NULL)"


def is_object_array(text: str) -> str:
    """Return true if the text is a valid JSON array of only objects, otherwise false or null."""
    return f"forall(try_cast({parse(text)} AS array<{_ANY_OBJECT}>), item -> item IS NOT NULL)"


def extract_leaves(text: str) -> str:
    """Flatten a JSON object into its leaf values, in document order. Arrays count as leaves.

    Each leaf is a struct of its dot-separated ``path``, ``json_type`` and ``text``. The object must
    come from ``read``. Each iteration expands one nesting level until no objects remain.
    """
    children = f"""zip_with(
        map_entries({_from_json("node.text", "map<string, string>")}),
        map_values({_from_json("node.text", "map<string, variant>")}),
        (spelled, typed) -> named_struct(
            'path', concat_ws('.', node.path, spelled.key),
            'json_type', {json_type("typed")},
            'text', spelled.value))"""
    expanded = f"""flatten(transform(level.nodes,
        node -> if(node.json_type = 'object', {children}, array(node))))"""
    next_level = "named_struct('nodes', nodes, 'open', array_contains(nodes.json_type, 'object'))"
    root = f"named_struct('path', string(NULL), 'json_type', 'object', 'text', {text})"
    return f"""aggregate(
        sequence(1, regexp_count({text}, '[{{]')),
        named_struct('nodes', array({root}), 'open', true),
        (level, step) -> if(level.open, {sql.bind_once("nodes", expanded, next_level)}, level),
        level -> level.nodes)"""


def get_field(value: str, *keys: str) -> str:
    """Extract the nested variant at path ``keys``. Keys must be simple identifiers."""
    return f"try_variant_get({value}, '$.{'.'.join(keys)}')"


def members(value: str) -> str:
    """Cast a JSON object to a map of variants, ordered by key."""
    return f"try_cast({value} AS map<string, variant>)"


def array_elements(value: str) -> str:
    """Cast a JSON array to an array of variants."""
    return f"try_cast({value} AS array<variant>)"


def is_object(value: str) -> str:
    """Check whether the value is a JSON object."""
    return f"(try_cast({value} AS {_ANY_OBJECT}) IS NOT NULL)"


def json_type(value: str) -> str:
    """Return the value's JSON type as written: string, number, boolean, array, object or null."""
    return f"""CASE left(schema_of_variant({value}), 4)
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'ARRA' THEN 'array'
        WHEN 'OBJE' THEN 'object' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def text(value: str) -> str:
    """Extract a JSON string, decoding its escape sequences."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN string({value}) END"


def flag(value: str) -> str:
    """Extract a JSON boolean."""
    return f"CASE WHEN schema_of_variant({value}) = 'BOOLEAN' THEN boolean({value}) END"


def identifier(value: str) -> str:
    """Extract a string id from any JSON string or integer, preserving every digit."""
    is_id = rf"schema_of_variant({value}) = 'STRING' OR string({value}) RLIKE r'^-?[0-9]+\z'"
    return f"CASE WHEN {is_id} THEN string({value}) END"


def numeral(value: str) -> str:
    """Extract a numeric field as text, accepting a JSON number or any string."""
    return (
        f"CASE WHEN {json_type(value)} IN ('string', 'number') THEN string({value}) END"
    )


def number(value: str) -> str:
    """Parse a quoted or unquoted number as a double."""
    return sql.decimal_number(f"string({value})")


def as_int(value: str) -> str:
    """Parse a quoted or unquoted integer as an int."""
    return sql.whole_number(f"string({value})")
