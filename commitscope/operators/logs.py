"""Access-log and error-log queries: searches, top-k and hourly or daily
aggregates.  Substring searches match anywhere in the line, as a text
search does; fields are positional as in `commitscope.sources.access_log`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.sources.access_log import field, parse_access_log, raw_fields


def grep_lines(log: DataFrame, needle: str = "File does not exist") -> DataFrame:
    return log.where(F.col("line").contains(needle)).select("log_file", "line_no", "line")


def requests_by_method(log: DataFrame, method: str = "POST") -> DataFrame:
    rows = raw_fields(log.where(F.col("line").contains(method)))
    return rows.select("log_file", "line_no", "time", "client", "path", "status", "size")


def first_requests(log: DataFrame, n: int = 3, needle: str = "GET") -> DataFrame:
    """The quoted request of the first `n` lines (by file, line) containing
    `needle`.  Only the `n` winners are numbered."""
    first = log.where(F.col("line").contains(needle)).select("log_file", "line_no", "line") \
        .orderBy("log_file", "line_no").limit(n)
    request = F.when(F.size(F.split("line", '"', -1)) >= 3, F.get(F.split("line", '"', -1), 1))
    return first.select(F.row_number().over(Window.orderBy("log_file", "line_no")).cast("int").alias("ord"),
                        "log_file", "line_no", request.alias("request"))


def largest_response(log: DataFrame, method: str = "POST") -> DataFrame:
    """Client and path of the `method` line with the largest size (`-` or a
    missing size as 0); ties to the smaller `client,path` text."""
    rows = log.where(F.col("line").contains(method)).select(field(1).alias("client"), field(7).alias("path"),
                                                            field(10).alias("_size"))
    # whole numbers of any length compare by their digits without leading zeros
    digits = F.coalesce(F.when(F.col("_size").rlike("^[0-9]+$"), F.regexp_replace("_size", "^0+", "")), F.lit(""))
    key = F.concat_ws(",", F.coalesce("client", F.lit("")), F.coalesce("path", F.lit("")))
    return rows.orderBy(F.length(digits).desc(), digits.desc(), key.asc()).limit(1).select("client", "path")


def top_client(log: DataFrame, method: str = "POST") -> DataFrame:
    """The client with most `method` lines; ties to the greater client."""
    rows = log.where(F.col("line").contains(method)).select(field(1).alias("client"))
    return rows.groupBy("client").agg(F.count(F.lit(1)).alias("requests")) \
        .orderBy(F.desc("requests"), F.desc("client")).limit(1).select("requests", "client")


def hourly_request_stats(log: DataFrame) -> DataFrame:
    """Per UTC hour: requests, POSTs, bytes, server errors, distinct clients.
    Bytes beyond the range of a bigint are NULL."""
    p = parse_access_log(log).where(F.col("ts").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return p.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("method") == "POST", 1)).alias("posts"),
        F.coalesce(F.sum(F.col("bytes").cast("decimal(20,0)")), F.lit(0)).try_cast("bigint").alias("bytes"),
        F.count(F.when(F.col("status_code") >= 500, 1)).alias("server_errors"),
        F.countDistinct("client").alias("clients"))


ERROR_STAMP = r"^\[[A-Za-z]{3} ([A-Za-z]{3}) +([0-9]{1,2}) [0-9]{2}:[0-9]{2}:[0-9]{2} ([0-9]{4})\] \[([^\]]*)\]"


def error_levels_daily(log: DataFrame, needle: str = "File does not exist") -> DataFrame:
    """Error-log lines per (stamp date, level), with those reporting a
    missing file; lines of another form share one row with NULL keys."""
    line = F.col("line")
    ok = line.rlike(ERROR_STAMP)
    text = F.concat_ws(" ", F.regexp_extract(line, ERROR_STAMP, 3), F.regexp_extract(line, ERROR_STAMP, 1),
                       F.regexp_extract(line, ERROR_STAMP, 2))
    day = F.to_date(F.try_to_timestamp(text, F.lit("yyyy MMM d")))
    stamped = ok & day.isNotNull()
    rows = log.select(F.when(stamped, day).alias("date"),
                      F.when(stamped, F.regexp_extract(line, ERROR_STAMP, 4)).alias("level"),
                      line.contains(needle).alias("_hit"))
    return rows.groupBy("date", "level").agg(F.count(F.lit(1)).alias("lines"),
                                             F.count(F.when(F.col("_hit"), 1)).alias("missing_files"))


def heavy_hitter_clients(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients with at least `share` of all non-empty lines, with their
    counts.  Counting is one grouped aggregation with map-side combining, so
    a client sending a third of all requests costs no more than any other."""
    lines = log.where(F.col("line") != "").select(field(1).alias("client"))
    total = lines.count()
    counts = lines.groupBy("client").agg(F.count(F.lit(1)).alias("requests_estimate"))
    return counts.where(F.col("requests_estimate") >= F.lit(share * total))


def not_found_paths(log: DataFrame) -> DataFrame:
    """Per path answered with status 404: requests and distinct clients."""
    p = parse_access_log(log).where(F.col("status_code") == 404)
    return p.groupBy("path").agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client").alias("clients"))
