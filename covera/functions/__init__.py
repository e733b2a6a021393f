"""Column expressions shared by the operators and jobs."""

from covera.functions.dates import (AS_OF, as_of_date, completed_years, days_between,
                                    int_to_date, month_boundaries, valid_int_date)
from covera.functions.keys import blank_to_null, key, key_upper, unit_hash, hash_value

__all__ = [
    "AS_OF", "as_of_date", "completed_years", "days_between", "int_to_date",
    "month_boundaries", "valid_int_date", "blank_to_null", "key", "key_upper",
    "unit_hash", "hash_value",
]
