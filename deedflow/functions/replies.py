"""SQL expressions for classifying search service responses and handling tile paths.

The response expressions read the columns ``status``, ``attempt`` and ``body``. A tile path is empty for
a whole region, and each bisection appends ``0`` (low side) or ``1`` (high side).
"""

from deedflow.functions.sql import first_matching_label, text

# The service's error message for an oversized polygon; the capture group is the reported area.
_OVERSIZE_MESSAGE_PATTERN = text(
    r'(?U)\A\s*\{"message":"Surface\s+([^\n]*?)\s+du\s+GeoJSON\s+trop\s+grande"\}'
)

# The service's status codes: success (200), quota exhausted (402), search unavailable (501) and forbidden (403).
IS_SUCCESS = "(status <=> 200)"
QUOTA_EXHAUSTED = 402
THROTTLED_STATUSES = (QUOTA_EXHAUSTED, 501)
IS_THROTTLED = f"coalesce(status IN {THROTTLED_STATUSES}, false)"
IS_FORBIDDEN = "(status <=> 403)"

IS_OVERSIZE = (
    f"coalesce({IS_FORBIDDEN} AND body RLIKE {_OVERSIZE_MESSAGE_PATTERN}, false)"
)
REPORTED_AREA = (
    f"if({IS_OVERSIZE}, regexp_extract(body, {_OVERSIZE_MESSAGE_PATTERN}, 1), NULL)"
)

ACTION = first_matching_label(
    {
        "ok": IS_SUCCESS,
        "retry": f"{IS_THROTTLED} AND attempt = 1",
        "split": IS_OVERSIZE,
    },
    otherwise="drop",
)


def is_tile_path(path: str) -> str:
    """Check whether the string is a well-formed tile path, containing only ``0`` and ``1``."""
    return f"(translate({path}, '01', '') = '')"


def tile_lineage(path: str) -> str:
    """List every prefix of a tile path, from the whole region down to the tile itself."""
    return (
        f"transform(sequence(0, length({path})), depth -> substring({path}, 1, depth))"
    )
