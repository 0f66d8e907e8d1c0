"""Calendar attributes of a date: parts, Portuguese names, season and bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January first.
MONTH_NAMES = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro")

# Portuguese weekday names, Sunday first (Spark's dayofweek numbering).
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")


def _pick(names: tuple[str, ...], index: Column) -> Column:
    expr = None
    for i, name in enumerate(names, start=1):
        expr = F.when(index == i, name) if expr is None else expr.when(index == i, name)
    return expr


def month_name(mes: Column) -> Column:
    """Portuguese month name for 1-12, else NULL."""
    return _pick(MONTH_NAMES, mes)


def date_parts(d: Column) -> dict[str, Column]:
    """Year, month, day, quarter, ISO week, weekday (Sunday 1) and day of year."""
    return {
        "ano": F.year(d), "mes": F.month(d), "dia": F.dayofmonth(d),
        "trimestre": F.quarter(d), "semana_ano": F.weekofyear(d),
        "dia_semana": F.dayofweek(d), "dia_ano": F.dayofyear(d),
    }


def date_names(d: Column) -> dict[str, Column]:
    """Month, weekday and quarter names."""
    return {
        "nome_mes": month_name(F.month(d)),
        "nome_dia_semana": _pick(WEEKDAY_NAMES, F.dayofweek(d)),
        "nome_trimestre": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
    }


def season(d: Column) -> Column:
    """Southern-hemisphere season of the month."""
    m = F.month(d)
    return (F.when(m.isin(12, 1, 2), "Verão")
            .when(m.isin(3, 4, 5), "Outono")
            .when(m.isin(6, 7, 8), "Inverno")
            .when(m.isin(9, 10, 11), "Primavera"))


def school_period(d: Column) -> Column:
    """School holidays (summer Dec-Feb, winter Jun-Jul) or term time."""
    m = F.month(d)
    return (F.when(m.isin(12, 1, 2), "Férias de Verão")
            .when(m.isin(6, 7), "Férias de Inverno")
            .otherwise("Período Letivo"))


def date_flags(d: Column) -> dict[str, Column]:
    """Weekend flag and half of the month."""
    return {
        "fim_de_semana": F.dayofweek(d).isin(1, 7),
        "quinzena": F.when(F.dayofmonth(d) <= 15, "Primeira Quinzena")
                     .otherwise("Segunda Quinzena"),
    }


def period_bounds(d: Column) -> dict[str, Column]:
    """First and last day of the month and first day of the year."""
    return {
        "primeiro_dia_mes": F.trunc(d, "month"),
        "ultimo_dia_mes": F.last_day(d),
        "primeiro_dia_ano": F.trunc(d, "year"),
    }
