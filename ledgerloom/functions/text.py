"""Normalization and comparison of manually entered text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_NORMALIZED_LABEL_REGEX = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: `d'arune e-wallets NGO` becomes `D'Arune E-Wallets Ngo`.

    `initcap` starts a word only after a space, so one is lent to each non-letter and taken back.
    """
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def tidy_label(text: Column) -> Column:
    """Trim and title-case a label. Most are already normalized, so a cheap check skips the expensive rewrite."""
    return F.when(text.rlike(_NORMALIZED_LABEL_REGEX), text).otherwise(
        title_case(strip(text))
    )


def fold_name(name: Column | str) -> Column:
    """Normalize a name for case- and accent-insensitive comparison.

    Spark has no built-in Unicode decomposition, so that step uses an Arrow UDF.
    """

    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return F.lower(F.regexp_replace(decompose(name), r"\p{M}", ""))
