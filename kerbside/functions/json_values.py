"""SQL expressions for strictly typed parsing of JSON from external sources.

VARIANT preserves what a fixed schema would lose: whether 14.5 was a number or a string, and
whether a key was null or missing. All expressions return null on invalid input instead of raising.
"""


def json_field(document: str, key: str) -> str:
    """Extract a top-level field of a VARIANT object; SQL null only if the key is missing."""
    return f"try_variant_get({document}, '$.{key}')"


def json_number(value: str) -> str:
    """Cast a JSON number to a double."""
    return f"""
        CASE WHEN schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
             THEN try_cast({value} AS double) END"""


def json_string(value: str) -> str:
    """Cast a JSON string to a SQL string."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN cast({value} AS string) END"


def json_integer(value: str) -> str:
    """Cast a JSON number or boolean to a 32-bit integer, truncating toward zero."""
    return f"CASE WHEN schema_of_variant({value}) <> 'STRING' THEN try_cast({value} AS int) END"


def parse_integer(text: str) -> str:
    """Parse ASCII digits as a 32-bit integer, allowing a sign and surrounding whitespace."""
    return rf"CASE WHEN {text} RLIKE r'\A\s*+[+-]?[0-9]++\s*+\z' THEN try_cast({text} AS int) END"
