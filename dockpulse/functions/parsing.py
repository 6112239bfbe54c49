"""Strict parsers for untrusted text. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.numeric import column

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_TIMESTAMP = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
_ISO_MINUTE = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?<!\d)[01]?\d(?!\d)"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_text(text: Column | str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number. Unlike a plain cast, this rejects 'NaN', 'inf' and '1f'."""
    return F.when(column(text).rlike(_NUMBER), column(text).try_cast("double"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD hh:mm:ss[.fraction]'. Unlike a plain cast, this rejects '2024'."""
    return F.when(
        column(text).rlike(_TIMESTAMP), column(text).try_cast("timestamp_ntz")
    )


def parse_iso_minute(text: Column | str) -> Column:
    """Parse a leading 'YYYY-MM-DDThh:mm' as a timestamp without time zone."""
    return F.regexp_extract(text, _ISO_MINUTE, 0).try_cast("timestamp_ntz")


def parse_switch(text: Column) -> Column:
    """Parse a boolean feed value encoded as true/false or 1/0."""
    return F.when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)


def year_in_name(name: Column | str) -> Column:
    """Extract the first year (19xx or 20xx) from a file name."""
    return F.regexp_extract(name, _YEAR, 0).try_cast("int")


def month_in_name(name: Column | str) -> Column:
    """Extract the first standalone month-like number from a file name; null unless it is 1-12."""
    month = F.regexp_extract(name, _MONTH, 0).try_cast("int")
    return F.when(month.between(1, 12), month)


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse text into a struct with the fields in ``schema`` if it is exactly one JSON object.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content.
    Wrapping the text in an envelope detects both cases: either the closing marker is not parsed,
    or the array does not contain exactly one element.
    """
    envelope = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    parsed = F.from_json(
        envelope, f"values ARRAY<STRUCT<{schema}>>, closed BOOLEAN", _STRICT_JSON
    )

    def unwrap(record: Column) -> Column:
        return F.when(
            record["closed"] & (F.size(record["values"]) == 1),
            F.get(record["values"], 0),
        )

    return F.transform(F.array(parsed), unwrap)[0]
