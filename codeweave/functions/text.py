"""Hashes and line counts of source bytes, computed JVM-side.

Two hashes exist on purpose: change detection hashes the raw bytes, while the
published hash is taken over the leniently decoded text with universal newlines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"

# Characters that end a line for str.splitlines(), after CR and CRLF became LF:
# LF, VT, FF, FS (U+001C), GS (U+001D), RS (U+001E), NEL (U+0085), LS (U+2028), PS (U+2029).
LINE_TERMINATORS = "[\\n\\x{0B}\\x{0C}\\x{1C}\\x{1D}\\x{1E}\\x{85}\\x{2028}\\x{2029}]"


def raw_hash(content: str | Column = "content") -> Column:
    """Lower-case hex MD5 of the raw bytes; '' when the content is null (unreadable file)."""
    c = F.col(content) if isinstance(content, str) else content
    return F.coalesce(F.md5(c), F.lit(""))


def lenient_text(content: str | Column = "content") -> Column:
    """UTF-8 decode replacing each maximal invalid sequence by U+FFFD, BOM kept,
    then every CRLF and lone CR turned into LF (Python's universal newlines)."""
    c = F.col(content) if isinstance(content, str) else content
    decoded = F.make_valid_utf8(c.cast("string"))
    return F.regexp_replace(decoded, "\\r\\n?", "\n")


def file_hash(text: Column) -> Column:
    """Published hash: MD5 of the UTF-8 bytes of the decoded text."""
    return F.md5(F.encode(text, "UTF-8"))


def line_count(text: Column) -> Column:
    """Python's len(text.splitlines()): terminators, plus one for a non-empty unterminated tail."""
    terminators = F.regexp_count(text, F.lit(LINE_TERMINATORS))
    tail = F.when((F.length(text) > 0) & ~text.rlike(LINE_TERMINATORS + "\\z"), 1).otherwise(0)
    return (terminators + tail).cast("int")
