"""Splitting of the ``Description (CODE)`` department text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def department_parts(client_dept: Column) -> Column:
    """Pieces of a department text: ``)`` becomes `` (`` and the text is split on `` (``.

    ``Sistemas (D01)`` gives ``[Sistemas, D01, '']`` and ``Ops(D01)`` gives
    ``[Ops(D01, '']``; a null text gives null.
    """
    return F.split(F.replace(client_dept, F.lit(")"), F.lit(" (")), r" \(", -1)


def department_desc(client_dept: Column) -> Column:
    """First piece of the department text (the description)."""
    return F.get(department_parts(client_dept), 0)


def department_code(client_dept: Column) -> Column:
    """Second piece of the department text (the code); null when there is none."""
    return F.get(department_parts(client_dept), 1)


def top_unit(department_name: Column, placeholder: str) -> Column:
    """Top level of a ``A > B > C`` department path, or ``placeholder`` when null."""
    return F.coalesce(F.substring_index(department_name, " > ", 1), F.lit(placeholder))
