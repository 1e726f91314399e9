"""Column expressions for units, missing values and model time.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fill value the model stores write for cells without data.
FILL_VALUE = 1.0e20

# Kelvin to degrees Fahrenheit: (v - 273.15) * 1.8 + 32.
KELVIN_OFFSET = 273.15
FAHRENHEIT_SCALE = 1.8
FAHRENHEIT_OFFSET = 32.0
# Relative humidity is stored as a fraction and shown in percent.
PERCENT_SCALE = 100.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_display_units(value: str | Column, variable: str | Column) -> Column:
    """Convert a raw model value to the atlas display unit of its variable.

    Any variable whose name contains ``tas`` (case-sensitive) is a temperature in kelvin
    and is shown in degrees Fahrenheit; ``hurs`` is a fraction shown in percent; every
    other variable is shown as stored. NULL stays NULL.
    """
    v, var = _col(value), _col(variable)
    return (F.when(var.contains("tas"),
                   (v - F.lit(KELVIN_OFFSET)) * F.lit(FAHRENHEIT_SCALE) + F.lit(FAHRENHEIT_OFFSET))
            .when(var == F.lit("hurs"), v * F.lit(PERCENT_SCALE))
            .otherwise(v))


def clean_grid_value(value: str | Column) -> Column:
    """NULL for a missing grid value: NULL, NaN or the store fill value."""
    v = _col(value)
    return F.when(v.isNull() | F.isnan(v) | (v == F.lit(FILL_VALUE)), F.lit(None).cast("double")) \
        .otherwise(v)


def year_of_time(time: str | Column) -> Column:
    """Calendar year of a model time stamp written as text.

    The year is the integer before the first ``-``; this works in every model calendar
    (365-day, 360-day with ``02-30``, sub-daily stamps) without building a date.
    """
    return F.substring_index(_col(time), "-", 1).try_cast("int")


def is_finite(value: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
