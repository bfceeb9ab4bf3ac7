"""SQL expressions for dates, amounts and identifiers."""

from deedflow.functions.sql import text

# A non-zero four-digit year, followed by month and day with optional zero padding.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Gifts and transfers between public bodies are declared at a nominal price of 0 or 1.
NOMINAL_PRICE = 1


def parse_date(value: str) -> str:
    """Parse a year-month-day string; null unless the entire string is a valid date."""
    return f"if({value} RLIKE {text(_DATE_PATTERN)}, try_cast({value} AS date), NULL)"


def to_cents(amount: str, precision: int) -> str:
    """Convert a double to ``decimal(precision, 2)``; null if it is not finite or overflows.

    The double product ``100 * amount`` is rounded half away from zero, so 1.005 gives 1.00.
    A plain cast would round the shortest decimal representation instead and give 1.01.
    """
    cents = f"cast(bigint(round({amount} * 100)) AS decimal({precision}, 0))"
    is_in_range = f"abs({amount} * 100) < 1e{precision}d - 0.5d"
    return f"if({is_in_range}, cast({cents} * 0.01 AS decimal({precision}, 2)), NULL)"


def total(amount: str) -> str:
    """Build an aggregate that sums decimal amounts as ``decimal(38, 2)``, returning 0 if there are none."""
    return f"cast(coalesce(sum({amount}), 0) AS decimal(38, 2))"


def is_finite(*values: str) -> str:
    """Check whether all the doubles are finite; false if any is null."""
    return "coalesce({}, false)".format(
        " AND ".join(f"abs({value}) < double('inf')" for value in values)
    )


def department(parcel_id: str = "idpar") -> str:
    """Extract the department code from the first two characters of a parcel id."""
    return f"substring({parcel_id}, 1, 2)"


def region_key(source_file: str, feature_pos: str) -> str:
    """Build a region id. The separator stops feature 10 of file ``1`` colliding with feature 0 of file ``11``."""
    return f"concat({source_file}, '_', {feature_pos})"
