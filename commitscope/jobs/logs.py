"""Jobs over the stored web-server logs (`access_log`, `error_log`)."""

from __future__ import annotations

from commitscope.operators import logs as ops
from commitscope.operators import sessions
from commitscope.session import job_folder
from commitscope.sources import access_log as al
from commitscope.sources.tables import read_table


def _access(spark, root):
    return read_table(spark, root, "access_log")


def parse_access_log(spark, root):
    return al.parse_access_log(_access(spark, root))


def access_log_to_csv(spark, root):
    """Write the access log as header-less CSV into a new folder and return
    the folder read back.  A missing input table raises an error."""
    path = f"{job_folder(spark, 'access_log_to_csv')}/csv"
    al.write_access_log_csv(_access(spark, root), path)
    return al.read_access_log_csv(spark, path)


def grep_lines(spark, root):
    return ops.grep_lines(read_table(spark, root, "error_log"))


def requests_by_method(spark, root):
    return ops.requests_by_method(_access(spark, root))


def first_requests(spark, root):
    return ops.first_requests(_access(spark, root))


def largest_response(spark, root):
    return ops.largest_response(_access(spark, root))


def top_client(spark, root):
    return ops.top_client(_access(spark, root))


def hourly_request_stats(spark, root):
    return ops.hourly_request_stats(_access(spark, root))


def error_levels_daily(spark, root):
    return ops.error_levels_daily(read_table(spark, root, "error_log"))


def heavy_hitter_clients(spark, root):
    return ops.heavy_hitter_clients(_access(spark, root))


def not_found_paths(spark, root):
    return ops.not_found_paths(_access(spark, root))


def client_sessions(spark, root):
    """Visits of each client over all servers and rotated files."""
    return sessions.client_sessions(al.parse_access_log(_access(spark, root)))
