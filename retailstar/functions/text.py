"""Text cleaning used by the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after white space or after ASCII punctuation other than the
# apostrophe. As a Java regex: split just after any of these characters.
# The classes are: ! " # $ % &   ( ) * + , - . /   : ; < = > ? @   [ \ ] ^ _ `   { | } ~
WORD_BREAK = r"(?<=[\s!-&(-/:-@\[-`{-~])"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (other white space stays)."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Lower-case everything, then upper-case the first character of each word.

    Unlike Spark's ``initcap`` a hyphen, slash or other punctuation starts a
    new word ("Mary-Jane"), while an apostrophe does not ("O'neil").
    NULL stays NULL.
    """
    pieces = F.split(F.lower(c), WORD_BREAK, -1)
    capped = F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(capped, "")
