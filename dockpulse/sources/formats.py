"""Reader and writer options that round-trip strings through files unchanged."""

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}

# Nulls are written as empty fields and empty strings as "". The CSV reader distinguishes them only
# if nullValue is non-empty, so it is set to a sentinel character that no file contains.
READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff"},
}
