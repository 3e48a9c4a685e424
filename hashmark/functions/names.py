"""Column expressions for player names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, translate

# Generational suffixes, which feeds include inconsistently.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

# The Angstrom sign is the highest code point that decomposes to an ASCII letter.
MAX_ACCENTED_CODE_POINT = 0x212B


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map accented letters to their ASCII base (via NFD)."""
    letters = map(chr, range(0x80, MAX_ACCENTED_CODE_POINT + 1))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    latin = {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(latin), "".join(latin.values())


def normalize_name(name: Column | str) -> Column:
    """A name reduced to bare letters for comparison: 'José D'Arc Jr.' becomes 'josedarc'."""
    cleaned = regexp_replace(
        lower(translate(name, *_build_accent_table())), "[^a-z ]", ""
    )
    suffix_pattern = rf"(?<![a-z])({'|'.join(NAME_SUFFIXES)}) *$"
    return regexp_replace(cleaned, f"{suffix_pattern}| ", "")


def concat_full_name(first: Column | str, last: Column | str) -> Column:
    """Join first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)
