"""Flatten structs and maps into top-level columns named ``parent.child``."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, try_element_at
from pyspark.sql.types import DataType, MapType, StructType


def flatten(
    df: DataFrame, map_keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return the non-nested columns, followed by one column per struct field and map key.

    ``map_keys`` lists the keys to extract by map path; keys of other maps are inferred from the
    data. Arrays and JSON strings are left intact, and the row count does not change.
    """
    sorted_fields = sorted(
        df.schema, key=lambda f: isinstance(f.dataType, MapType | StructType)
    )
    leaves = [
        leaf
        for field in sorted_fields
        for leaf in _iter_leaf_columns(
            df, field.name, df[quoted(field.name)], field.dataType, map_keys
        )
    ]
    names = deduplicate_column_names(path for path, _ in leaves)
    return df.select(*[column for _, column in leaves]).toDF(*names)


def discover_keys(df: DataFrame, map_col: Column | str) -> list[str]:
    """Return a map column's distinct keys, sorted. Only the keys are collected to the driver."""
    keys = df.select(explode(F.map_keys(map_col))).distinct()
    return sorted(key for (key,) in keys.collect())


def deduplicate_column_names(paths: Iterable[str]) -> list[str]:
    """Make column names unique by appending ``~2``, ``~3``, ... to case-insensitive duplicates."""
    seen: set[str] = set()
    names = []
    for path in paths:
        name, suffix = path, 1
        while _fold_case(name) in seen:
            suffix += 1
            name = f"{path}~{suffix}"
        seen.add(_fold_case(name))
        names.append(name)
    return names


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def _fold_case(name: str) -> str:
    # Spark also treats the dotted and dotless I as equal to the ASCII letter.
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def _iter_leaf_columns(
    df: DataFrame,
    path: str,
    column: Column,
    data_type: DataType,
    map_keys: Mapping[str, Sequence[str]] | None,
) -> Iterator[tuple[str, Column]]:
    if isinstance(data_type, StructType):
        children = [
            (field.name, column[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, MapType):
        keys = (
            map_keys[path]
            if map_keys and path in map_keys
            else discover_keys(df, column)
        )
        children = [
            (key, try_element_at(column, lit(key)), data_type.valueType) for key in keys
        ]
    else:
        yield path, column
        return
    for name, child, child_type in children:
        yield from _iter_leaf_columns(df, f"{path}.{name}", child, child_type, map_keys)
