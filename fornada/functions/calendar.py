"""Portuguese weekday labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names from Monday to Sunday, spelt as the reports print them
# (terça with a cedilla, sabado without an accent).
WEEKDAY_LABELS = ("segunda", "terça", "quarta", "quinta", "sexta", "sabado", "domingo")


def weekday_label(day) -> Column:
    """Portuguese weekday name of a date column."""
    d = F.col(day) if isinstance(day, str) else day
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.weekday(d) + 1)
