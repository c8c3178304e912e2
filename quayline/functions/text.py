"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import Expression, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Expression) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces.

    Nearly all text begins and ends with a visible ASCII character, and checking for that is much faster than trimming.
    """
    text = as_column(text)
    last_byte = F.substring(text.cast("string").cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))
