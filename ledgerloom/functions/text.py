"""Parse and normalize text entered at branches: codes, timestamps, amounts, integers and names.

The parsers are stricter than Spark's casts, which accept words such as 'today',
exponents and partial dates. Invalid input becomes null instead of raising an error.
"""

from string import ascii_lowercase, ascii_uppercase

from ledgerloom.schema import INTEGER, MONEY, TEXT, TIME, Field

# Case-insensitive, accent-insensitive collation.
CI_AI_COLLATION = "UNICODE_CI_AI"

# Regex for the accepted input formats of each data type.
FORMAT_PATTERNS = {
    TIME: r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    MONEY: r"[+-]?[0-9]++(\.[0-9]++)?",
    INTEGER: r"[0-9]{1,18}",
}


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces from `text`, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def ascii_upper(text: str) -> str:
    """Uppercase the ASCII letters in `text`, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def uppercase_code(text: str) -> str:
    """Uppercase a code. The ASCII fast path avoids loading Unicode case tables, which takes seconds per executor."""
    return (
        f"if(octet_length({text}) > length({text}), upper({text}), {ascii_upper(text)})"
    )


def parse_code(text: str) -> str:
    """Normalize a code from a feed to its stored form: trimmed, with ASCII letters uppercased."""
    return ascii_upper(trim_to_null(text))


def parse_value(text: str, data_type: str) -> str:
    """Parse `text` as a timestamp, an amount rounded to the cent or an integer; null if malformed."""
    is_well_formed = rf"trim({text}) RLIKE r'\A{FORMAT_PATTERNS[data_type]}\z'"
    return f"try_cast(if({is_well_formed}, trim({text}), NULL) AS {data_type})"


def parse_field(field: Field) -> str:
    """Parse the string column named `field.name` into the field's type."""
    if field.type == TEXT:
        return parse_code(field.name) if field.code else field.name
    return parse_value(field.name, field.type)


def normalize_text(text: str) -> str:
    """Lowercase and trim a name or address and collapse repeated spaces, preserving accents and line breaks."""
    return f"regexp_replace(trim(lower({text})), '  +', ' ')"
