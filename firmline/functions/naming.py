"""Helpers for quoting and renaming columns."""

from collections import Counter

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_camel_case(name: str) -> str:
    """Convert a name to camel case (`code_APE` -> `codeApe`). Text before the first underscore is unchanged."""
    head, *words = name.split("_")
    return head + "".join(word[:1].upper() + word[1:].lower() for word in words)


def rename_columns_to_camel_case(df: DataFrame) -> DataFrame:
    """Rename all columns to camel case, raising on collisions. Names are compared case-insensitively, as in Spark."""
    new_names = [to_camel_case(name) for name in df.columns]
    name_counts = Counter(name.lower() for name in new_names)
    colliding = [
        old for old, new in zip(df.columns, new_names) if name_counts[new.lower()] > 1
    ]
    if colliding:
        raise ValueError(f"columns {colliding} would collide in camel case")
    return df.toDF(*new_names)
