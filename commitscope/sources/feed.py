"""The raw JSON-lines commit feed: parsing, validation and quarantine.

Each line is parsed JVM-side against the fixed commit schema, with dates kept
as text first, so an unparsable date can be told apart from an absent one.  A
line is valid when it is one JSON object with a non-empty text `sha`, a text
`url` and a committer date that is an ISO instant.  Optional fields never make
a line invalid: one that cannot be read as its type is NULL.  Invalid lines
keep their `seq_no` and `file_name` and get a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from commitscope.schemas import COMMIT
from commitscope.sources.typed import instant, is_object, kind, only_value, with_text_dates

ODD = "_odd"
_PARSED = StructType([*with_text_dates(COMMIT), StructField(ODD, StringType())])


def _array(name: str) -> Column:
    """An array of the record.  If the parser met an odd value it may have given
    up a whole array, whose elements are then read one by one."""
    texts = F.try_variant_get("v", f"$[0].{name}", "array<string>")
    each = F.transform(texts, lambda x: F.from_json(x, COMMIT[name].dataType.elementType))
    return F.coalesce(F.col(f"j.{name}"), F.when(F.col(f"j.{ODD}").isNotNull(), each), F.array())


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add `record` (the typed commit, NULL when invalid) and `reason`
    (NULL when valid) to each feed row."""
    p = feed.select("seq_no", "file_name", only_value("line").alias("v"),
                    F.from_json("line", _PARSED, {"columnNameOfCorruptRecord": ODD}).alias("j"))
    is_text = lambda name: F.coalesce(kind(F.col("v"), f"$[0].{name}") == "STRING", F.lit(False))
    record = F.col("j").dropFields(ODD) \
        .withField("commit.committer.date", instant(F.col("j.commit.committer.date"))) \
        .withField("commit.author.date", instant(F.col("j.commit.author.date"))) \
        .withField("parents", _array("parents")).withField("files", _array("files"))
    reason = (F.when(~is_object("v"), F.lit("malformed json"))
              .when(~is_text("sha") | (F.col("j.sha") == ""), F.lit("missing sha"))
              .when(~is_text("url"), F.lit("missing url"))
              .when(instant(F.col("j.commit.committer.date")).isNull(), F.lit("unparsable commit date")))
    return p.select("seq_no", "file_name", reason.alias("reason"), F.when(reason.isNull(), record).alias("record"))


def valid_commits(parsed: DataFrame) -> DataFrame:
    """Valid lines as full nested commit records with their feed position."""
    return parsed.where(F.col("reason").isNull()).select("seq_no", "file_name", "record.*")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("seq_no", "file_name", "reason")


def flat_feed_commits(valid: DataFrame) -> DataFrame:
    """The flat columns of an ingested feed commit."""
    return valid.select(
        "seq_no", "file_name", "sha", "url", F.col("commit.committer.date").alias("committed_at"),
        F.col("commit.author.date").alias("authored_at"), F.col("commit.author.name").alias("author_name"),
        F.col("commit.committer.name").alias("committer_name"), F.col("commit.message").alias("message"),
        F.transform("parents", lambda p: p["sha"]).alias("parents"),
        F.col("stats.total").alias("stats_total"), F.col("stats.additions").alias("stats_additions"),
        F.col("stats.deletions").alias("stats_deletions"), F.size("files").cast("bigint").alias("n_files"))
