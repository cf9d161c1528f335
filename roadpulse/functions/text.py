"""Word tokens of zone names and phrases, as phrase lookups match them.

A token is a maximal run of Unicode letters and digits of the lower-cased
text; everything else separates tokens. No Unicode normalization is applied,
so a decomposed Hangul name gives other tokens than its composed form.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def name_tokens(text: Column) -> Column:
    """Lower-cased letter/digit tokens of a text, in order; null stays null."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def token_text(tokens: Column) -> Column:
    """Tokens joined by blanks, which no token contains."""
    return F.array_join(tokens, " ")


def padded_token_text(tokens: Column) -> Column:
    """Tokens joined by blanks with a blank on each side.

    Tokens never contain a blank, so a phrase's padded text occurs inside a
    name's padded text exactly when its tokens occur there consecutively.
    """
    return F.concat(F.lit(" "), token_text(tokens), F.lit(" "))


def contains_phrase(name_tokens_col: Column, phrase_tokens_col: Column) -> Column:
    """True when the phrase's non-empty token sequence occurs in the name's."""
    return (F.size(phrase_tokens_col) > 0) & F.contains(
        padded_token_text(name_tokens_col), padded_token_text(phrase_tokens_col)
    )


def composed(text: Column | str) -> Column:
    """``text`` in composed Unicode form (NFC), for which there is no built-in function.

    It runs in Python: apply it to distinct names, not to every row.
    """

    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return compose(text)
