"""Column expressions shared by the operators."""

from gatehouse.functions.dates import (
    deadline_at,
    instant,
    instant_column,
    iso_date,
    midnight_utc,
    utc_date,
)
from gatehouse.functions.text import quoted_name_list

__all__ = [
    "deadline_at",
    "instant",
    "instant_column",
    "iso_date",
    "midnight_utc",
    "quoted_name_list",
    "utc_date",
]
