"""Plan inspection: what a query will do once it runs.

Used to check plans in tests and before a job is scheduled: no Cartesian
products, no row-at-a-time Python in batch plans, the columns a scan reads
and the filters it pushes down.
"""

from commitscope.plans.inspect import (
    has_cartesian_product, physical_plan, pushed_filters, python_operators, scan_read_schemas, shuffle_count,
)
