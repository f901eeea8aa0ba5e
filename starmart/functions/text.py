"""String cleaning and normalization for comparisons."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    nullif,
    regexp_replace,
    substring,
    upper,
    when,
)

# The characters with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = col(text) if isinstance(text, str) else text
    # Trimming a set of characters is slow, so skip it when both ends are visible ASCII characters.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def clean_key(name: str) -> Column:
    """Cast a key column to a trimmed string. Blank keys become null and leading zeros are preserved."""
    return nullif(strip(col(name).cast("string")), lit(""))


def clean_label(text: Column | str) -> Column:
    """Trim and uppercase a name or category. Blank values become null."""
    return upper(nullif(strip(text), lit("")))


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase the text, and collapse each run of whitespace to a single space."""
    return regexp_replace(upper(strip(text)), r"\p{IsWhite_Space}+", " ")
