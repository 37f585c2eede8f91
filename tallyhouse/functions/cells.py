"""Spark SQL expressions for parsing CSV text into typed values.

Spark's CSV reader matches columns across files by position, and its casts accept text such as
``3d`` while rejecting ``2.0`` as an integer. These expressions apply the shop's own parsing rules instead.
Each reader returns null for text that is invalid for its type.

The functions take the plain name of a string column and return Spark SQL. Every load builds dozens of
these expressions, which takes seconds with the Column API but negligible time with SQL strings.
"""

from collections.abc import Callable, Iterable

# Null representations written by spreadsheets and DataFrame libraries.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on cells of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# The capture group excludes enclosing quotes. A cell with stray quotes is read verbatim up to the next comma.
_CELL_AND_COMMA = rf'"?((?<="){_QUOTED_TEXT}(?=",)|(?<!")[^,]*+)"?,'
_UNCLOSED_LAST_CELL = rf'(?:(?:"{_QUOTED_TEXT}"|(?!")[^,]*+),)*+"{_QUOTED_TEXT}\z'
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_PLAIN_INT = r"-?[0-9]{1,18}+"
_NOT_ZERO = r"\A[^1-9eE]*+[1-9]"
_OVER_19_DIGITS = r"\A[^1-9]*+(?:[0-9]\.?+){19}[0.]*+[1-9]"
_DATE_OR_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_PLAIN_DATE = r"[12][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_PLAIN_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"

# Patterns for the common format of each type. Every matching cell is valid, but not every valid cell matches.
PLAIN_CELLS = {
    "int": _PLAIN_INT,
    "float": rf"{_PLAIN_INT}(?:\.[0-9]++)?",
    "date": rf"{_PLAIN_DATE}(?: {_PLAIN_TIME})?",
    "iso_date": rf"{_PLAIN_DATE}(?:[ T]{_PLAIN_TIME}(?:\.[0-9]{{1,6}})?)?",
    "str": rf'[^,"]++|"{_QUOTED_TEXT}"',
}


def split_record(record: str) -> str:
    """Split a record into cells and strip enclosing quotes. Most records have no quotes and use a plain split."""
    quote_aware_split = f"regexp_extract_all({record} || ',', r'{_CELL_AND_COMMA}', 1)"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def cells_match(record: str, patterns: Iterable[str]) -> str:
    """Check that a record has exactly one matching cell per pattern. This is cheaper than splitting it."""
    return rf"{record} RLIKE r'\A{','.join(patterns)}\z'"


def ends_inside_quotes(line: str) -> str:
    """Check whether the line's last cell has an unclosed quote, meaning the record continues on the next line."""
    return f"""contains({line}, '"') AND {line} RLIKE r'\\A{_UNCLOSED_LAST_CELL}'"""


def closes_open_cell(line: str) -> str:
    """Check whether a line that starts inside a quoted cell closes it just before a comma or the end of the line."""
    return rf"""{line} RLIKE r'\A{_QUOTED_TEXT}"(?:,|\r?\z)'"""


def keeps_quotes_open(line: str) -> str:
    """Check whether a line that starts inside a quoted cell also ends inside the same or a later quoted cell."""
    return rf"""{line} RLIKE r'\A{_QUOTED_TEXT}(?:\z|",{_UNCLOSED_LAST_CELL})'"""


def _unescape_quotes(cell: str) -> str:
    return f"""replace({cell}, '""', '"')"""


def parse_header(header: str) -> str:
    """Parse a header line into column names. An empty file yields an empty array."""
    return f"coalesce(transform({split_record(header)}, name -> {_unescape_quotes('name')}), array())"


def has_value(cell: str) -> str:
    return f"{cell} NOT IN {NULL_MARKERS}"


def read_text(cell: str) -> str:
    return f"CASE WHEN {has_value(cell)} THEN {_unescape_quotes(cell)} END"


def read_float(cell: str) -> str:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    value = f"try_cast({cell} AS double)"
    return f"CASE WHEN {cell} RLIKE r'{_NUMBER}' AND abs({value}) < double('inf') THEN {value} END"


def read_int(cell: str) -> str:
    """Parse a 64-bit integer, such as ``7``, ``007``, ``7.0`` or ``7e3``, without loss of precision.

    The first branch handles plain integers. The others rule out values that a decimal cannot represent exactly.
    """
    decimal_value = f"try_cast({cell} AS decimal(38, 19))"
    return rf"""CASE WHEN {cell} RLIKE r'\A{_PLAIN_INT}\z' THEN try_cast({cell} AS bigint)
                     WHEN {cell} NOT RLIKE r'{_NUMBER}' THEN NULL
                     WHEN {cell} NOT RLIKE r'{_NOT_ZERO}' THEN 0
                     WHEN {cell} RLIKE r'{_OVER_19_DIGITS}' OR abs(try_cast({cell} AS double)) < 1 THEN NULL
                     WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS bigint) END"""


def read_date(cell: str) -> str:
    """Parse a valid date or timestamp formatted exactly as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``."""
    return f"CASE WHEN {cell} RLIKE r'{_DATE_OR_TIMESTAMP}' THEN try_cast({cell} AS timestamp_ntz) END"


def read_iso_date(cell: str) -> str:
    """Like ``read_date``, but also accept a ``T`` separator and one to six fractional-second digits."""
    return f"CASE WHEN {cell} RLIKE r'{_ISO_TIME}' THEN try_cast({cell} AS timestamp_ntz) END"


READERS: dict[str, Callable[[str], str]] = {
    "int": read_int,
    "float": read_float,
    "date": read_date,
    "iso_date": read_iso_date,
    "str": read_text,
}
