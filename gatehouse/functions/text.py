"""Text formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_name_list(names: Column | str) -> Column:
    """Render an array of names the way Python prints a list of strings:
    `['a', 'b']`, each name in single quotes, or in double quotes when it
    contains a single quote."""
    names = F.col(names) if isinstance(names, str) else names
    quoted = F.transform(
        names,
        lambda n: F.when(n.contains("'"), F.concat(F.lit('"'), n, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), n, F.lit("'"))
        ),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
