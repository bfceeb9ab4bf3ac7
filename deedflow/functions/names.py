"""Normalization of place names, street names and land-use labels for matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_commune_name(commune: str = "commune") -> str:
    """Trim and uppercase a commune name. Accents are preserved because they distinguish communes."""
    return f"upper(trim({commune}))"


def normalize_land_use(label: str = "libelle") -> str:
    """Trim and lowercase a land-use label."""
    return f"lower(trim({label}))"


def normalize_name(column: str) -> Column:
    """Strip accents from a name, uppercase it, collapse repeated spaces and trim it.

    Spark has no Unicode decomposition, so that step runs as an Arrow UDF and the result is a
    ``Column`` rather than a SQL string.
    """

    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    unaccented = F.regexp_replace(decompose(column), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.upper(unaccented), " {2,}", " "))
