"""Column expressions that frame and read XML property records.

Records are framed by literal tags, not by an XML parser: a record is the
span from a start tag to the next end tag, both included, and scanning
resumes after each end tag. A start tag with attributes therefore opens no
record, records inside comments count, and a span with no end tag is dropped.

Fields are then read with XPath: the value of element ``name`` is the text
that follows the start of any element of that name (any letter case, any
depth) up to the next start tag, so text after a closing tag still belongs
to the element opened last. Characters up to U+0020 are stripped from both
ends, and a missing element gives ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.fields import col, regex_quote

START_TAG = "<property>"
END_TAG = "</property>"


def _pieces(content: Column, end_tag: str) -> Column:
    return F.split(content, regex_quote(end_tag), -1)


def framed_records(content: str | Column, start_tag: str = START_TAG, end_tag: str = END_TAG) -> Column:
    """ARRAY of the records framed by literal tags in one document, in order."""
    if len(end_tag) < 2 or not start_tag:
        raise ValueError("start and end tags must be non-empty, end tag at least 2 characters")
    pieces = _pieces(col(content), end_tag)
    # Every piece but the last was closed by an end tag; within it, the record
    # starts at the first start tag.
    closed = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    spans = F.transform(
        closed,
        lambda p: F.when(
            F.instr(p, start_tag) > 0,
            F.concat(F.substring(p, F.instr(p, start_tag), 1 << 30), F.lit(end_tag)),
        ),
    )
    return F.filter(spans, lambda s: s.isNotNull())


def has_cut_record(content: str | Column, start_tag: str = START_TAG, end_tag: str = END_TAG) -> Column:
    """True when a start tag occurs after the last complete record (an unterminated span)."""
    pieces = _pieces(col(content), end_tag)
    return F.instr(F.element_at(pieces, -1), start_tag) > 0


def _escape_text(s: Column) -> Column:
    return F.replace(F.replace(F.replace(s, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def cdata_as_text(fragment: str | Column) -> Column:
    """Rewrite CDATA sections as escaped character data.

    XPath returns only the first of adjacent text and CDATA runs, so CDATA is
    turned into ordinary text first; the decoded value is unchanged. A CDATA
    section without its closing ``]]>`` is left alone and fails parsing.
    """
    parts = F.split(col(fragment), regex_quote("<![CDATA["), -1)

    def rewrite(p: Column, i: Column) -> Column:
        close = F.instr(p, "]]>")
        return F.when((i == 0) | (close == 0), F.when(i == 0, p).otherwise(F.concat(F.lit("<![CDATA["), p))).otherwise(
            F.concat(_escape_text(F.substring(p, 1, close - 1)), F.substring(p, close + 3, 1 << 30))
        )

    return F.array_join(F.transform(parts, rewrite), "")


def _xpath_for(element: str) -> str:
    lower = element.lower()
    upper = element.upper()
    letters_upper = "".join(dict.fromkeys(upper))
    letters_lower = "".join(dict.fromkeys(lower))
    return (
        "//text()[(ancestor::*|preceding::*)[last()]"
        f"[translate(local-name(),'{letters_upper}','{letters_lower}')='{lower}']]"
    )


def strip_control(s: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(s, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def element_text(fragment: str | Column, element: str) -> Column:
    """Text of every ``element`` (any letter case) in a record, joined and stripped.

    The fragment must be well-formed XML; a malformed record fails the query.
    """
    if not element.isalnum():
        raise ValueError(f"element name must be alphanumeric: {element!r}")
    texts = F.xpath(cdata_as_text(fragment), F.lit(_xpath_for(element)))
    return strip_control(F.coalesce(F.array_join(texts, ""), F.lit("")))
