"""Parsing the keys that grid stores and annual files carry in their names.

A grid store is named ``<variable>/<model>_<scenario>_<member>_<grid>``.
An annual file lives at ``.../<folder>/<model>_<scenario>_<variable>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: str | Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(_col(path), "/", -1)


def parent_segment(path: str | Column) -> Column:
    """The path segment just before the file name; NULL when there is none."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))


def csv_name_parts(path: str | Column) -> Column:
    """The ``_``-separated parts of an annual file name without its ``.csv``."""
    stem = F.regexp_replace(last_segment(path), r"\.csv$", "")
    return F.split(stem, "_")


def csv_name_is_valid(path: str | Column) -> Column:
    """An annual file name must split into exactly model, scenario and variable."""
    return F.size(csv_name_parts(path)) == 3


def store_variable(store: str | Column) -> Column:
    """The folder of a grid store, which names its variable."""
    s = _col(store)
    return F.when(F.instr(s, "/") > 0, F.substring_index(s, "/", 1))


def store_name_parts(store: str | Column) -> Column:
    """The ``_``-separated parts of a grid store name after its first ``/``."""
    s = _col(store)
    rest = F.when(F.instr(s, "/") > 0, s.substr(F.instr(s, "/") + 1, F.lit(1 << 30)))
    return F.split(rest, "_")


def store_name_is_valid(store: str | Column) -> Column:
    """A store name is valid when a non-empty variable folder is followed by exactly
    four non-empty ``_``-separated parts."""
    parts = store_name_parts(store)
    var = store_variable(store)
    return (F.coalesce(F.length(var) > 0, F.lit(False))
            & F.coalesce(F.size(parts) == 4, F.lit(False))
            & F.coalesce(F.forall(parts, lambda p: F.length(p) > 0), F.lit(False)))
