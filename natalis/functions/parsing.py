"""Typing of delivered registry text into staged values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would let a line break follow.
_DIGITS = r"^[0-9]+\z"


def clean_text(c: Column) -> Column:
    """Trimmed text; empty becomes NULL. Case is kept."""
    t = F.trim(c)
    return F.when(t != "", t)


def digits_int(c: Column, type_: str = "int") -> Column:
    """Trimmed text made only of digits, as an integer; anything else is NULL.

    ``' 3200'`` gives 3200; ``'3200.0'``, ``'2,950'`` and ``'-1'`` give NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(_DIGITS), t.try_cast(type_))


def code(c: Column) -> Column:
    """A category code: trimmed digits with leading zeros removed, else NULL.

    ``'01'`` is ``'1'`` and ``'00'`` is ``'0'``, so codes compare as numbers do.
    """
    t = F.trim(c)
    return F.when(t.rlike(_DIGITS), F.regexp_replace(t, "^0+(?=[0-9])", ""))


def ddmmyyyy_date(c: Column) -> Column:
    """Exactly eight digits forming a valid ``ddMMyyyy`` date, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "ddMMyyyy"))


def sex_label(c: Column) -> Column:
    """``1``/``M`` Masculino, ``2``/``F`` Feminino (any case), else Ignorado."""
    t = F.upper(F.trim(c))
    return (F.when(t.isin("1", "M"), "Masculino")
            .when(t.isin("2", "F"), "Feminino")
            .otherwise("Ignorado"))


def delivery_label(parto_code: Column) -> Column:
    """Delivery code ``1`` Vaginal, ``2`` Cesáreo, else Ignorado."""
    return (F.when(parto_code == "1", "Vaginal")
            .when(parto_code == "2", "Cesáreo")
            .otherwise("Ignorado"))


def state_code(c: Column) -> Column:
    """Trimmed, upper-cased state abbreviation; empty becomes NULL."""
    t = F.upper(F.trim(c))
    return F.when(t != "", t)
