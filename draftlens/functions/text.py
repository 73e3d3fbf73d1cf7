"""Text cleaning: header names, repaired apostrophes, player names, shares and lenient casts."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three characters a UTF-8 right single quote turns into when read as Windows-1252.
GARBLED_APOSTROPHE = "â€™"


def clean_name(name: str) -> str:
    """Lower snake case for one header: camel humps and runs of other characters become ``_``.

    A blank header becomes ``x``; a header starting with a digit gets an ``x`` in front.
    """
    text = "" if name is None else str(name)
    text = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", text)
    text = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", text)
    text = text.replace("%", "_percent_").replace("#", "_number_")
    text = re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_").lower()
    if not text:
        return "x"
    if text[0].isdigit():
        return "x" + text
    return text


def clean_names(names: Iterable[str]) -> list[str]:
    """Clean every header and make repeats unique: the second ``pick`` becomes ``pick_2``."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        base = clean_name(name)
        count = seen.get(base, 0) + 1
        seen[base] = count
        out.append(base if count == 1 else f"{base}_{count}")
    return out


def repair_apostrophe(col: Column) -> Column:
    """Replace every garbled apostrophe with an ASCII one; nothing else changes."""
    return F.replace(col, F.lit(GARBLED_APOSTROPHE), F.lit("'"))


def null_if_text(col: Column, sentinel: str = "NA") -> Column:
    """Null where the text equals the sentinel exactly (case-sensitive, untrimmed)."""
    return F.when(col.isNull() | (col != F.lit(sentinel)), col)


def parse_int_text(col: Column) -> Column:
    """Trimmed integer text to bigint; ``NA``, blank and unparsable text give null."""
    trimmed = F.trim(col)
    return F.when(trimmed != F.lit("NA"), trimmed.try_cast("bigint"))


def parse_count_text(col: Column) -> Column:
    """Counts shown with thousands commas, such as ``1,250``, to bigint; empty gives null."""
    return F.regexp_replace(F.trim(col), ",", "").try_cast("bigint")


def parse_percent(col: Column) -> Column:
    """``85%`` to 0.85; blank or unparsable text gives null."""
    return F.try_divide(F.replace(col, F.lit("%"), F.lit("")).try_cast("double"), F.lit(100.0))


def whole_number(col: Column) -> Column:
    """A double that holds a whole number, as bigint; fractions, NaN and null give null."""
    return F.when(
        ~F.isnan(col) & (F.abs(col) < F.lit(9.0e18)) & (col == F.floor(col).cast("double")),
        col.cast("bigint"),
    )


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def short_player_name(col: Column) -> Column:
    """``12-A.Name`` to ``A Name``: drop two-digit then one-digit jersey prefixes, first dot to space.

    Every match of each prefix pattern is removed, in that order, before the first dot is replaced.
    """
    no_two = F.regexp_replace(col, "[0-9][0-9][-]", "")
    no_one = F.regexp_replace(no_two, "[0-9][-]", "")
    return F.regexp_replace(no_one, r"^([^.]*)[.]", "$1 ")


def empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)
