"""Built-in expressions over texts. Words are the runs of characters between ASCII white space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """A text column in which null reads as the empty text."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName = "text") -> Column:
    """The words of a text column; none for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)
