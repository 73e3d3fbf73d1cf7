"""The letter scale, banding of numeric grades, team colours and franchise renames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed 15-level letter scale, lowest first.
LETTER_LEVELS = ["F-", "F", "F+", "D-", "D", "D+", "C-", "C", "C+", "B-", "B", "B+", "A-", "A", "A+"]

# Bands of a numeric grade rounded half to even to one decimal: (low, high, letter), both ends
# inclusive. Anything outside every band, a missing grade included, gets DEFAULT_BAND_LETTER.
GRADE_BANDS = [
    (0.0, 0.9, "F"),
    (1.0, 1.2, "D"),
    (1.3, 1.6, "D+"),
    (1.7, 1.9, "C-"),
    (2.0, 2.2, "C"),
    (2.3, 2.6, "C+"),
    (2.7, 2.9, "B-"),
    (3.0, 3.2, "B"),
    (3.3, 3.6, "B+"),
    (3.7, 3.9, "A-"),
]
DEFAULT_BAND_LETTER = "A"

# Former franchise names of the graded league and the names that replaced them.
FRANCHISE_RENAMES = {"Old Harbor Ravens": "Redwater Ravens", "Lowfield Titans": "Riverton Badgers"}

# Canonical drafting team for season rows: the first rule whose text the name contains wins.
DRAFTED_BY_RULES = [("Ravens", "Redwater Ravens"), ("Lowfield", "Riverton Badgers")]

GRADED_LEAGUE = "PFL"


def letter_position(letter: Column) -> Column:
    """Position 1-15 of a letter on the scale (exact text); null for anything else."""
    levels = F.array(*[F.lit(level) for level in LETTER_LEVELS])
    return F.nullif(F.array_position(levels, letter), F.lit(0))


def scale_letter(letter: Column) -> Column:
    """The letter if it is on the scale, else null."""
    return F.when(letter_position(letter).isNotNull(), letter)


def band_letter(number: Column, default: str = DEFAULT_BAND_LETTER) -> Column:
    """Letter for a numeric grade, from the value rounded half to even to one decimal."""
    rounded = F.bround(number, 1)
    expr = None
    for low, high, letter in GRADE_BANDS:
        cond = rounded.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr.otherwise(F.lit(default))


def _hex_digit(ch: Column) -> Column:
    value = F.conv(F.lower(ch), 16, 10).try_cast("int")
    valid = F.lower(ch).rlike("^[0-9a-f]$")
    return F.when(valid, value).otherwise(F.lit(0))


def brightness(color: Column) -> Column:
    """Sum of the three channels of ``#RRGGBB`` (0-765), digit by digit; a bad digit counts 0.

    The first digit of each pair weighs 16 and the second 1, so ``#1G0000`` is 16. Null is 0.
    """
    total = F.lit(0)
    for pos in range(2, 8):
        weight = 16 if pos % 2 == 0 else 1
        total = total + F.lit(weight) * _hex_digit(F.substring(color, pos, 1))
    return F.coalesce(total, F.lit(0)).cast("bigint")


def display_color(primary: Column, secondary: Column, threshold: int = 140) -> Column:
    """The primary colour if its brightness exceeds the threshold, else the secondary one."""
    return F.when(brightness(primary) > F.lit(threshold), primary).otherwise(secondary)


def rename_franchise(team: Column) -> Column:
    """Replace former franchise names by exact match."""
    expr = team
    for old, new in FRANCHISE_RENAMES.items():
        expr = F.when(expr == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def canonical_drafted_by(name: Column) -> Column:
    """Canonical drafting team: the first rule whose text the name contains, else the name."""
    expr = None
    for needle, canonical in DRAFTED_BY_RULES:
        cond = name.contains(needle)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(name)
