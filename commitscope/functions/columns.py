"""Column expressions: repository names, file extensions, UTC calendar parts,
revert depth and the 64-bit name hash.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation.  Calendar parts are computed from epoch seconds
and are therefore UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "URL_PATTERN", "full_repo", "repo_owner", "repo_short_name", "utc_date", "utc_hour",
    "day_part", "dotted_extension", "word_extension", "revert_depth", "name_id",
    "day_label", "epoch_seconds", "commit_time", "author_time", "author_name", "committer_name",
]

# <scheme>://<host>/repos/<owner>/<name>/commits/<sha>, every part non-empty.
URL_PATTERN = r"^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_repo(url="url") -> Column:
    """`owner/name` of a commit API url, NULL when the url has another shape."""
    u = _col(url)
    return F.when(u.rlike(URL_PATTERN),
                  F.concat(F.regexp_extract(u, URL_PATTERN, 1), F.lit("/"),
                           F.regexp_extract(u, URL_PATTERN, 2)))


def repo_owner(url="url") -> Column:
    u = _col(url)
    return F.when(u.rlike(URL_PATTERN), F.regexp_extract(u, URL_PATTERN, 1))


def repo_short_name(url="url") -> Column:
    """Repository name without its owner, so forks of one name merge."""
    u = _col(url)
    return F.when(u.rlike(URL_PATTERN), F.regexp_extract(u, URL_PATTERN, 2))


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(86400)) / 3600).cast("int")


def day_label(date) -> Column:
    """A date as `dd-MM-yyyy` text."""
    return F.date_format(_col(date), "dd-MM-yyyy")


def day_part(hour) -> Column:
    h = _col(hour)
    return (F.when((h >= 5) & (h <= 11), "morning")
            .when((h >= 12) & (h <= 16), "afternoon")
            .when((h >= 17) & (h <= 20), "evening")
            .otherwise("night"))


def dotted_extension(filename) -> Column:
    """Extension as the text after the last dot of the whole path.

    `unknown` without a dot; trailing dots are stripped first and a name left
    without a dot is its own extension (`a.` gives `a`, `v1.2/Makefile` gives
    `2/Makefile`).  NULL for a NULL name.
    """
    f = _col(filename)
    stripped = F.regexp_replace(f, r"\.+\z", "")
    return F.when(f.isNull(), F.lit(None).cast("string")) \
        .when(~f.contains("."), F.lit("unknown")) \
        .otherwise(F.substring_index(stripped, ".", -1))


def word_extension(filename) -> Column:
    """Extension only when the text after the last dot is ASCII word characters."""
    f = _col(filename)
    return F.nullif(F.regexp_extract(f, r"\.([A-Za-z0-9_]+)\z", 1), F.lit(""))


def revert_depth(message) -> Column:
    """Number of `Revert` occurrences once trailing repeats of it are cut off."""
    m = _col(message)
    body = F.regexp_replace(m, r"(Revert)+\z", "")
    return ((F.length(body) - F.length(F.replace(body, F.lit("Revert"), F.lit("")))) / 6).cast("bigint")


def name_id(name) -> Column:
    """64-bit vertex id of a name.

    The MD5 hex of the UTF-8 name, with leading zeros removed, is hashed with
    MD5 again; the version nibble (high half of byte 6) is set to 3 as in a
    name-based UUID, and bytes 0-7 are read as a signed big-endian long.
    """
    first = F.regexp_replace(F.md5(F.encode(_col(name), "UTF-8")), "^0+", "")
    h = F.md5(F.encode(first, "UTF-8"))
    high = F.concat(F.substring(h, 1, 12), F.lit("3"), F.substring(h, 14, 3))
    return F.conv(high, 16, -10).cast("bigint")


def commit_time() -> Column:
    """Commit time: `commit.committer.date`."""
    return F.col("commit.committer.date")


def author_time() -> Column:
    return F.col("commit.author.date")


def author_name() -> Column:
    """Author name as stored: `commit.author.name`."""
    return F.col("commit.author.name")


def committer_name() -> Column:
    """Committer name as stored: `commit.committer.name`."""
    return F.col("commit.committer.name")
