"""Column expressions over slash-separated file paths.

Staged feed files live at ``temp/<stamp>/d=<yyyyMMdd>/h=<HH>/<name>`` and
warehouse files at ``warehouse/<table>_<token>/<partition dirs>/<name>``.
Substring functions are used instead of arrays where possible so the
expressions stay cheap and code-generated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The directory value Spark gives rows whose key is null.
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment(path: str | Column, n: int) -> Column:
    """The n-th (1-based) slash-separated segment of a path."""
    return F.substring_index(F.substring_index(_col(path), "/", n), "/", -1)


def load_stamp(path: str | Column = "file_path") -> Column:
    """Load stamp of a staged file: the second path segment."""
    return segment(path, 2)


def plain_path(path: str | Column) -> Column:
    """A path as the file system knows it, from the percent-encoded form of ``_metadata.file_path``.

    A plus sign stands for itself there, while URL decoding would make it a space.
    """
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))


# Characters that Spark percent-encodes in the directory names of partitions; the percent sign comes first.
_ENCODED = "%\"#'*/:=?\\\x7f{[]^" + "".join(map(chr, range(1, 32)))


def partition_directory(keys: Sequence[str]) -> Column:
    """The nested directory ``a=x/b=y`` in which Spark keeps the rows with these values of text columns."""
    parts = []
    for key in keys:
        encoded = F.col(key)
        for c in _ENCODED:
            encoded = F.replace(encoded, F.lit(c), F.lit(f"%{ord(c):02X}"))
        plain = ~F.col(key).rlike(r"""[%"#'*/:=?\\\x7f{\[\]^\x01-\x1f]""")
        value = F.when(plain, F.col(key)).otherwise(encoded)
        parts.append(F.concat(F.lit(f"{key}="), F.coalesce(F.nullif(value, F.lit("")), F.lit(NULL_VALUE))))
    return F.concat_ws("/", *parts)


def partition_value(path: str | Column, key: str) -> Column:
    """The value of a partition key in a path of such directories, null for the directory of nulls."""
    held = F.regexp_extract(_col(path), f"/{re.escape(key)}=([^/]*)/", 1)
    return F.when(held != NULL_VALUE, F.when(held.contains("%"), plain_path(held)).otherwise(held))


def file_name(path: str | Column) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)


def directory(path: str | Column) -> Column:
    """Everything before the last slash (empty when there is none)."""
    p = _col(path)
    return F.when(p.contains("/"), F.left(p, F.length(p) - F.length(file_name(p)) - 1)).otherwise(
        F.lit("")
    )


def table_root(path: str | Column) -> Column:
    """The first two path segments joined by a slash."""
    return F.substring_index(_col(path), "/", 2)


def partition_below_root(path: str | Column) -> Column:
    """Segments between the table root and the file name, joined by slashes."""
    d = directory(path)
    root = table_root(path)
    return F.when(F.length(d) > F.length(root), F.substr(d, F.length(root) + 2)).otherwise(F.lit(""))


def has_segment(path: str | Column, name: str) -> Column:
    """True when one of the path's segments equals ``name``."""
    return F.array_contains(F.split(_col(path), "/"), name)


def before_segment(path: str | Column, name: str) -> Column:
    """Path before the first segment equal to ``name``, without the trailing slash."""
    p = _col(path)
    padded = F.concat(F.lit("/"), p, F.lit("/"))
    pos = F.locate(f"/{name}/", padded)
    return F.when(pos > 1, F.left(p, pos - 2)).otherwise(F.lit(""))


def is_data_file(path: str | Column) -> Column:
    """A data file: last segment starts with ``part-`` and no ``_temporary`` segment."""
    p = _col(path)
    return file_name(p).startswith("part-") & ~has_segment(p, "_temporary")


def stamp_time(stamp: str | Column) -> Column:
    """A ``yyyyMMddHHmm`` stamp read as a UTC time, whatever the session time zone.

    Malformed stamps give null instead of failing the job.
    """
    s = _col(stamp)

    def part(start: int, length: int) -> Column:
        return F.substr(s, F.lit(start), F.lit(length)).try_cast("int")

    return F.when(
        s.rlike(r"^[0-9]{12}$"),
        F.call_function(
            "try_make_timestamp",
            part(1, 4),
            part(5, 2),
            part(7, 2),
            part(9, 2),
            part(11, 2),
            F.lit(0).cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")
