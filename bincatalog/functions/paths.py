"""Column functions over object paths of the form ``<root>/<directory>/<rest>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_to(path: Column, root: Column) -> Column:
    """The part of ``path`` after ``root + '/'``, or NULL when ``path`` is not under ``root``."""
    prefix = F.concat(root, F.lit("/"))
    return F.when(path.startswith(prefix), F.substring(path, F.length(prefix) + 1, 2**31 - 1))


def directory_of(path: Column, root: Column) -> Column:
    """First segment after the root: the directory an object sits in."""
    rest = relative_to(path, root)
    return F.when(rest.contains("/"), F.substring_index(rest, "/", 1))


def rest_of(path: Column, root: Column) -> Column:
    """Everything after ``<root>/<directory>/``."""
    rest = relative_to(path, root)
    return F.when(rest.contains("/"), F.substring(rest, F.length(F.substring_index(rest, "/", 1)) + 2, 2**31 - 1))


def folder_of(path: Column) -> Column:
    """Everything before the last '/': the folder that a path lies in (empty if there is none)."""
    return F.left(path, F.greatest(F.length(path) - F.length(name_of(path)) - 1, F.lit(0)))


def name_of(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def extension_of(path: Column) -> Column:
    """Text after the last '.' of the last segment, lower-cased (trailing spaces kept); NULL if none."""
    name = name_of(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def is_scannable_name(rest: Column) -> Column:
    """What a non-recursive ``binaryFile`` scan with default options returns.

    A direct child (no '/') whose name does not start with '_' or '.'.
    """
    return rest.isNotNull() & ~rest.contains("/") & ~rest.startswith("_") & ~rest.startswith(".")
