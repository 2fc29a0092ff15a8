"""Word splitting: lower-case with Unicode rules, split at non-word runs.

A word is a maximal run of ASCII letters, digits and underscores after
lower-casing, so ``Café don't`` gives ``caf``, ``don``, ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that separate words after lower-casing.
NON_WORD = "[^a-z0-9_]+"


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null or blank text."""
    pieces = F.split(F.lower(text), NON_WORD)
    return F.coalesce(F.filter(pieces, lambda w: w != ""), F.array().cast("array<string>"))
