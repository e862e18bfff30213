"""String matching and normalization of categorical values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions.numeric import as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. ``$`` would also accept a trailing newline."""
    return as_column(text).rlike(rf"(?d)\A(?:{pattern})\z")


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters, so ``semi-annual`` becomes ``Semi-Annual``."""
    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.when(matches(text, "[A-Z][a-z]*"), text).otherwise(
        F.array_join(F.transform(tokens, F.initcap), "")
    )


def clean_category(text: Column | str) -> Column:
    """Strip and title-case a subscription or contract name; null becomes an empty string."""
    return F.coalesce(title_case(strip(text)), F.lit(""))


def clean_gender(text: Column | str) -> Column:
    """Normalize lowercase labels and numbers that truncate to 1 or 0 to ``Male`` or ``Female``.

    Other values are unchanged, and null becomes an empty string.
    """
    return (
        F.when(matches(text, r"[Mm]ale|\+?0*1(?:\.[0-9]+)?"), "Male")
        .when(matches(text, r"[Ff]emale|[+-]?0+(?:\.[0-9]+)?"), "Female")
        .otherwise(F.coalesce(text, F.lit("")))
    )
