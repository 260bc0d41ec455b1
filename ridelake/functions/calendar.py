"""Calendar attributes of a date column, as the date dimension carries them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Seven calendar attributes keyed by their dimension column names.

    ``ano`` is the calendar year while ``semana_ano`` is the ISO-8601 week,
    so 2024-12-30 is year 2024, week 1.  ``dia_semana`` runs from 1
    (Sunday) to 7 (Saturday) and ``nome_dia_semana`` is the full English
    day name.  A NULL date gives NULL parts.
    """
    col = F.col(c) if isinstance(c, str) else c
    return {
        "ano": F.year(col),
        "mes": F.month(col),
        "dia": F.dayofmonth(col),
        "dia_semana": F.dayofweek(col),
        "nome_dia_semana": F.date_format(col, "EEEE"),
        "trimestre": F.quarter(col),
        "semana_ano": F.weekofyear(col),
    }
