"""Strict parsers for string values. Malformed input returns null instead of raising an error.

A plain cast is too lenient for vendor data: it trims whitespace and accepts ``NaN``, ``1d`` or ``2024``.
"""

DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
SCIENTIFIC_PATTERN = rf"{DECIMAL_PATTERN}([eE][-+]?[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]+"
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {sql_type}), NULL)"


def read_price(text: str) -> str:
    """Parse a price consisting of digits with an optional minus sign and fractional part."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "DOUBLE")


def read_volume(text: str) -> str:
    """Parse a volume as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "BIGINT")


def read_date(text: str) -> str:
    """Parse a valid yyyy-MM-dd date from the start of ``text``, ignoring any trailing time."""
    return _cast_if_matches(f"substring({text}, 1, 10)", ISO_DATE_PATTERN, "DATE")


def parse_legacy_audit_number(payload: str, key: str) -> str:
    """Parse the number in the first ``'key': value`` entry of a legacy audit payload.

    The value must be followed by a comma or closing brace, so truncated numbers are rejected.
    """
    value = rf"regexp_extract({payload}, '\'{key}\': ([^,}}]*)[,}}]', 1)"
    return _cast_if_matches(value, SCIENTIFIC_PATTERN, "DOUBLE")
