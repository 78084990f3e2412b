"""String normalization for codes, labels and names."""

import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    lower,
    lpad,
    reflect,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column

ZIP_WIDTH = 5

# All Unicode whitespace, ending at U+3000 (ideographic space). Spark's trim only strips U+0020.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"

# Combining marks occur only in the first two Unicode planes.
_COMBINING_CODEPOINT_LIMIT = 0x20000


def zero_pad(column: ColumnOrName, width: int = ZIP_WIDTH) -> Column:
    """Left-pad a code with zeros. Unlike ``lpad``, this never truncates a longer value."""
    text = as_column(column).cast("string")
    return lpad(text, greatest(lit(width), length(text)), "0")


def normalize_label(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, then lowercase."""
    return lower(btrim(column, lit(_WHITE_SPACE)))


def fold_accents(column: ColumnOrName) -> Column:
    """Decompose text (NFKD) and remove its combining marks: 'São' gives 'Sao', '2º' gives '2o'.

    Spark has no built-in for this but bundles ICU, which is called via reflection for non-ASCII
    text. The call blocks predicate pushdown, so apply filters first.
    """
    text = as_column(column)
    decomposed = reflect(lit(_ICU_NORMALIZER), lit("decompose"), text, lit(True))
    unaccented = regexp_replace(decomposed, _build_combining_mark_pattern(), "")
    return when(text.rlike(r"\P{ASCII}"), unaccented).otherwise(text)


def normalize_name(column: ColumnOrName) -> Column:
    """Normalize a name for comparison: trim, lowercase and remove accents."""
    return fold_accents(normalize_label(column))


def is_lower(column: ColumnOrName) -> Column:
    """Return whether the text has a lowercase letter and no uppercase or titlecase letters."""
    text = as_column(column)
    return text.rlike(r"\p{IsLowercase}") & ~text.rlike(
        r"[\p{IsUppercase}\p{IsTitlecase}]"
    )


def words(column: ColumnOrName) -> Column:
    """Tokenize text into lowercase, unaccented sequences of letters."""
    return regexp_extract_all(lower(fold_accents(column)), lit(r"\p{L}+"), 0)


@cache
def _build_combining_mark_pattern() -> str:
    """Build a regex for characters with a nonzero combining class.

    Java's "mark" category is too broad, because it also matches vowel signs.
    """
    ranges = []
    for is_mark, group in groupby(
        range(_COMBINING_CODEPOINT_LIMIT), lambda c: unicodedata.combining(chr(c)) > 0
    ):
        if is_mark:
            codepoints = list(group)
            ranges.append(rf"\x{{{codepoints[0]:x}}}-\x{{{codepoints[-1]:x}}}")
    return rf"(?=\P{{ASCII}})[{''.join(ranges)}]"
