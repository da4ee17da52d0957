"""Tables published as numbered versions under one fixed place.

A build writes its tables to a folder of its own. Only when all of them are complete
does a small file under the place name that folder as the next version, so readers
who ask for the newest version never see a table half written, and a build that stops
early leaves the version before it as the newest. Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from .storage import file_system, is_complete, path_exists, read_text_file

_NAMES = "_versions"


def new_folder(place: str) -> str:
    """A fresh folder for the tables of the next version."""
    return f"{place.rstrip('/')}/{uuid.uuid4().hex}"


def _numbers(spark: SparkSession, place: str) -> list[int]:
    folder = f"{place.rstrip('/')}/{_NAMES}"
    if not path_exists(spark, folder):
        return []
    fs, path = file_system(spark, folder)
    names = [str(f.getPath().getName()) for f in fs.listStatus(path)]
    return sorted(int(n) for n in names if n.isdigit())


def _name_file(place: str, number: int) -> str:
    return f"{place.rstrip('/')}/{_NAMES}/{number:09d}"


def newest_version(spark: SparkSession, place: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest version, or of the newest before another one; None if there is none."""
    for number in reversed(_numbers(spark, place)):
        if before is None or number < before:
            # The line's end shows that the name was written whole.
            text = read_text_file(spark, _name_file(place, number)) or ""
            if text.endswith("\n"):
                return number, f"{place.rstrip('/')}/{text.strip()}"
    return None


def publish(spark: SparkSession, place: str, folder: str, tables: Iterable[str], after: int | None = None) -> int:
    """Make `folder`, one that `new_folder` gave, the newest version; returns its number.

    tables: paths of all its tables, each of which must have been written whole.
    after: the number of the version that this one was built from. If another
    one was published meanwhile, this raises and changes nothing.
    """
    unfinished = [t for t in tables if not is_complete(spark, t)]
    if unfinished:
        raise ValueError(f"tables that were not written whole: {unfinished}")
    number = max(_numbers(spark, place), default=0) + 1
    current = newest_version(spark, place)
    if after is not None and (current is None or current[0] != after):
        raise RuntimeError(f"version {current and current[0]} was published since version {after} was read")
    fs, path = file_system(spark, _name_file(place, number))
    # Fails if a build that ends at the same moment has taken the number.
    out = fs.create(path, False)
    try:
        out.write(bytearray(f"{folder.rstrip('/').rsplit('/', 1)[-1]}\n".encode()))
    finally:
        out.close()
    return number
