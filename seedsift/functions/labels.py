"""Validate and normalize manually entered class labels."""

from seedsift.functions.sql import is_in, text
from seedsift.schema import CLASSES

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_valid_class(label: str) -> str:
    """Check whether ``label`` exactly matches a valid class; false for null."""
    return f"coalesce({is_in(label, CLASSES)}, false)"


def repaired_label(label: str) -> str:
    """Trim and uppercase ``label``, mapping 0 to O and 3 to E. The result may still be invalid."""
    normalized = f"translate(upper(btrim({label}, {text(WHITE_SPACE)})), '03', 'OE')"
    return f"IF({is_in(label, CLASSES)}, {label}, {normalized})"
