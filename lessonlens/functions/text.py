"""String expressions for log lines and subtitle text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(c: ColumnOrName, sep: str = " ") -> Column:
    """Split at every single ``sep``, dropping trailing empty pieces.

    Leading and inner empty pieces are kept.  The empty string gives one empty
    piece and a string made only of separators gives none -- the behaviour of
    a plain Java ``String.split`` with a one-character separator.
    """
    s = _col(c)
    quoted = "\\Q" + sep + "\\E"
    trimmed = F.regexp_replace(s, "(" + quoted + ")+\\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, quoted, -1)))


def non_blank(c: ColumnOrName) -> Column:
    """True when the text has a character above U+0020."""
    return _col(c).rlike("[^\\x00-\\x20]")


def letters_lower(c: ColumnOrName, keep: str = "A-Za-z") -> Column:
    """Delete every character but ``keep`` and ASCII whitespace, then lower-case.

    Characters are deleted, not replaced, so ``don't`` becomes ``dont`` and an
    accented letter vanishes.  ``keep`` is a regex character-class body, so a
    corpus in other alphabets can widen it.
    """
    return F.lower(F.regexp_replace(_col(c), "[^" + keep + " \\t\\n\\x0B\\f\\r]", ""))


def word_chars_lower(c: ColumnOrName) -> Column:
    """Delete every character but ASCII letters, digits and underscore; lower-case."""
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z0-9_]", ""))


def strip_control(c: ColumnOrName) -> Column:
    """Trim characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(_col(c), "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def is_cue_line(c: ColumnOrName) -> Column:
    """A subtitle cue number: one or more ASCII digits (after trimming)."""
    return strip_control(c).rlike("\\A[0-9]+\\z")


def is_timing_line(c: ColumnOrName) -> Column:
    """A subtitle timing line ``dd:dd:dd,ddd --> dd:dd:dd,ddd`` (after trimming)."""
    return strip_control(c).rlike(
        "\\A[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\\z")


def line_kind(c: ColumnOrName) -> Column:
    """Classify a subtitle line as ``cue``, ``timing``, ``blank`` or ``speech``."""
    trimmed = strip_control(c)
    return (F.when(is_cue_line(c), "cue").when(is_timing_line(c), "timing")
            .when(trimmed == "", "blank").otherwise("speech"))


def field_at(c: ColumnOrName, sep: str, index: int = 0) -> Column:
    """Field ``index`` (0-based) of the text split at ``sep``; '' when absent."""
    return F.split_part(_col(c), F.lit(sep), F.lit(index + 1))


def log_level(c: ColumnOrName, seps: str = ",:") -> Column:
    """Text before the first of the separator characters; the whole line if none."""
    return F.regexp_extract(_col(c), "\\A([^" + seps + "]*)", 1)


def log_date_text(c: ColumnOrName, seps: str = ",:", absent: Column | None = None) -> Column:
    """Text after the first separator, spaces trimmed at both ends.

    Lines without a separator give ``absent`` (null unless given).
    """
    s = _col(c)
    has_sep = s.rlike("[" + seps + "]")
    rest = F.regexp_extract(s, "(?s)\\A[^" + seps + "]*[" + seps + "](.*)\\z", 1)
    return F.when(has_sep, F.trim(rest)).otherwise(absent if absent is not None else F.lit(None))


def count_message(key: ColumnOrName, n: ColumnOrName) -> Column:
    """``'<key> has <n> instances'`` per row."""
    return F.concat(_col(key), F.lit(" has "), _col(n).cast("string"), F.lit(" instances"))
