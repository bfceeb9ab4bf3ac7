"""Partition pruning for any filter on the date column of a table partitioned by year.

Spark only prunes partitions for filters on the partition column, and does not know that the year derives from the date.
Joining to a calendar table exposes that relationship: a date filter propagates to the calendar, and dynamic
partition pruning scans only the years of the remaining days. This works for ``year(day) = 2020``, ranges and ``IN``
lists, in any session, without an optimizer extension.
"""

from collections.abc import Mapping
from datetime import date

# Only the calendar's 47,482 days are broadcast.
_FIRST_YEAR, _LAST_YEAR = 1970, 2099


def build_date_pruning_query(
    source: str, columns: Mapping[str, str], date_col: str, year_col: str
) -> str:
    """Build a query for ``columns`` of all rows in ``source``, partitioned by ``year_col``, the year of ``date_col``.

    Rows with a null date or outside the calendar range bypass the join. Null dates become a literal null, so a
    comparison eliminates them before any file is read. Out-of-range years are only pruned by a filter on ``year_col``.
    """
    first_day, last_day = (
        f"unix_date(DATE '{bound}')"
        for bound in (date(_FIRST_YEAR, 1, 1), date(_LAST_YEAR, 12, 31))
    )
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    null_date_select_list = ", ".join(
        f"date(NULL) AS {date_col}" if name == date_col else name for name in columns
    )
    return f"""
        WITH stored AS (SELECT {select_list} FROM {source}),
            calendar AS (SELECT date_from_unix_date(int(id)) AS day FROM range({first_day}, {last_day} + 1, 1, 1))
        SELECT /*+ BROADCAST(calendar) */ stored.*
        FROM stored JOIN calendar ON stored.{date_col} = calendar.day AND stored.{year_col} = year(calendar.day)
        WHERE stored.{year_col} >= {_FIRST_YEAR} AND stored.{year_col} <= {_LAST_YEAR}
        UNION ALL SELECT * FROM stored WHERE {year_col} < {_FIRST_YEAR} OR {year_col} > {_LAST_YEAR}
        UNION ALL SELECT {null_date_select_list} FROM stored WHERE {year_col} IS NULL"""
