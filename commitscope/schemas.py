"""Fixed schemas of the commit record, the geo event and the raw feed.

Readers always pass one of these schemas, so no job infers a schema by
scanning data, and a field that is missing from a record reads as NULL.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, LongType, StringType, StructField, StructType, TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PERSON = _struct(("name", StringType()), ("email", StringType()), ("date", TimestampType()))
ACCOUNT = _struct(("id", LongType()), ("login", StringType()), ("avatar_url", StringType()),
                  ("type", StringType()), ("site_admin", BooleanType()))
VERIFICATION = _struct(("verified", BooleanType()), ("reason", StringType()),
                       ("signature", StringType()), ("payload", StringType()))
FILE = _struct(("sha", StringType()), ("filename", StringType()), ("status", StringType()),
               ("additions", LongType()), ("deletions", LongType()), ("changes", LongType()),
               ("blob_url", StringType()), ("raw_url", StringType()),
               ("contents_url", StringType()), ("patch", StringType()))
STATS = _struct(("total", LongType()), ("additions", LongType()), ("deletions", LongType()))
COMMIT_BODY = _struct(("author", PERSON), ("committer", PERSON), ("message", StringType()),
                      ("tree", _struct(("sha", StringType()))), ("comment_count", LongType()),
                      ("verification", VERIFICATION))

# One commit as the code-hosting API returns it.
COMMIT = _struct(
    ("sha", StringType()), ("_id", StringType()), ("node_id", StringType()), ("url", StringType()),
    ("commit", COMMIT_BODY), ("author", ACCOUNT), ("committer", ACCOUNT),
    ("parents", ArrayType(_struct(("sha", StringType())), True)),
    ("stats", STATS), ("files", ArrayType(FILE, True)),
)

GEO = _struct(("sha", StringType()), ("created_at", TimestampType()), ("continent", StringType()))

FEED = _struct(("seq_no", LongType()), ("file_name", StringType()), ("line", StringType()))
