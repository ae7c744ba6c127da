"""File formats with options that let strings and timestamps round-trip without loss."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its reader and writer options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


_TIMESTAMP_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_STRICT_READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}
# Escape quotes by doubling them, as spreadsheets and databases expect, rather than with a backslash.
# If unset, charToEscapeQuoteEscaping defaults to NUL, so the reader would drop NUL characters.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        **_TIMESTAMP_WRITE_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={**_CSV_DIALECT, **_STRICT_READ_OPTIONS, "multiLine": "true"},
)
JSON = FileFormat(
    "json",
    write_options={**_TIMESTAMP_WRITE_OPTIONS, "ignoreNullFields": "false"},
    read_options=_STRICT_READ_OPTIONS,
)
