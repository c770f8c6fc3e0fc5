"""Text columns: space tokenising and word capitalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def tokens(text: Column | str) -> Column:
    """Split at every single space; tabs and punctuation stay in tokens.

    Empty tokens are kept: an empty line gives one empty token and doubled,
    leading or trailing spaces give empty tokens.
    """
    return F.split(_col(text), " ", -1)


def capitalize_words(text: Column | str) -> Column:
    """Upper-case the first character of every space-separated word, leave
    the rest unchanged and append one trailing space.

    Unlike ``initcap`` the tail of each word keeps its case, so ``mcDonald``
    becomes ``McDonald``.  NULL gives NULL; an empty line gives ``' '``.
    """
    words = F.transform(
        tokens(text),
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 2147483647)))
    return F.concat(F.array_join(words, " "), F.lit(" "))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
