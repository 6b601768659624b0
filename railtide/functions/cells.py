"""Strict parsing of spreadsheet cells.

These functions take and return SQL expression strings: the reports have over a hundred columns in
total, and Spark parses one expression much faster than Python can build it through the Column API.
"""

from railtide.sources.schemas import DAY, INTEGER, MONEY, TEXT, TIMESTAMP

BLANKS = ("", " ")

_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Expected format of each type in the reports. Spark's casts alone would also accept '1e3' or a bare date.
TYPE_PATTERNS = {
    MONEY: "-?[0-9]{1,16}([.][0-9]{1,2})?",
    INTEGER: "-?[0-9]{1,9}",
    TIMESTAMP: _TIMESTAMP_PATTERN,
    DAY: _TIMESTAMP_PATTERN,
}


def is_filled(cell: str) -> str:
    """Check that the cell is not missing, null or blank."""
    return f"coalesce({cell}, '') NOT IN {BLANKS}"


def _is_well_formed(cell: str, data_type: str) -> str:
    return rf"{cell} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z'"


def parse_cell(cell: str, data_type: str) -> str:
    """Parse the cell as ``data_type``. Blank or malformed cells become null."""
    if data_type == TEXT:
        return f"IF({cell} IN {BLANKS}, NULL, {cell})"
    cast_expr = f"try_cast({cell} AS {TIMESTAMP if data_type == DAY else data_type})"
    return f"CAST(IF({_is_well_formed(cell, data_type)}, {cast_expr}, NULL) AS {data_type})"


def has_value(cell: str, data_type: str) -> str:
    """Check that ``parse_cell`` gives a non-null value. Only dates and timestamps can be well formed yet invalid."""
    if data_type == TEXT:
        return is_filled(cell)
    if data_type in (MONEY, INTEGER):
        return f"coalesce({_is_well_formed(cell, data_type)}, false)"
    return f"{parse_cell(cell, TIMESTAMP)} IS NOT NULL"


def has_value_of_type(cell: str, type_column: str) -> str:
    """Apply ``has_value`` using each row's data type from ``type_column``."""
    cases = (
        f"WHEN '{data_type}' THEN {has_value(cell, data_type)}"
        for data_type in (TEXT, *TYPE_PATTERNS)
    )
    return f"CASE {type_column} {' '.join(cases)} END"


def truncate_to_minute(timestamp: str) -> str:
    """Truncate a local timestamp to the minute. Avoids ``date_trunc``, which depends on the session time zone."""
    return (
        f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp})))"
    )
