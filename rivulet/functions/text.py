"""Column expressions for HTML paragraphs, words, delimited fields and numbers.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never text, and HTML comments; removed first.
_HIDDEN = r"(?is)<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)"
# A paragraph start tag: <p> or <p ...>, in any case.
_P_START = r"(?i)<p(?:\s[^>]*)?>"
# Where a paragraph ends: </p>, or a start or end tag of one of these block elements.
_BLOCK_TAGS = "div|article|footer|nav|ul|ol|li|h1|h2|h3|h4|h5|h6|body"
_P_END = rf"(?is)(?:</p\s*>|</?(?:{_BLOCK_TAGS})(?=[\s/>])).*"
_BR = r"(?i)<br(?:\s[^>]*)?/?>"
_ANY_TAG = r"<[/!?]?[A-Za-z][^>]*>"
# Named references decoded before &amp;, with the characters they stand for.
_NAMED_REFS = [
    ("&quot;", '"'),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&nbsp;", " "),
    ("&middot;", "·"),
    ("&copy;", "©"),
]
_NUMERIC_REF = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"

# Maximal runs of letters and digits split into Han stretches and other stretches.
HAN_STRETCH = r"[\p{IsHan}&&[\p{L}\p{N}]]+"
OTHER_STRETCH = r"[[\p{L}\p{N}]&&[^\p{IsHan}]]+"


def _code_point_text(code: Column) -> Column:
    """The one-character string for a Unicode code point (via UTF-32 bytes)."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def decode_char_refs(text: Column) -> Column:
    """Decode the named references above and numeric ones, then ``&amp;`` last."""
    out = text
    for ref, char in _NAMED_REFS:
        out = F.replace(out, F.lit(ref), F.lit(char))
    refs = F.array_distinct(F.regexp_extract_all(out, F.lit(_NUMERIC_REF), 0))

    def one(acc: Column, ref: Column) -> Column:
        body = F.regexp_extract(ref, _NUMERIC_REF, 1)
        code = F.when(
            F.lower(F.substring(body, 1, 1)) == "x", F.conv(F.substring(body, 2, 8), 16, 10)
        ).otherwise(body).cast("long")
        char = F.when(code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF), _code_point_text(code))
        return F.when(char.isNull(), acc).otherwise(F.replace(acc, ref, char))

    # References to "&" come last, so that what they form is not decoded again.
    ampersand = lambda ref: ref.rlike("^&#(0*38|[xX]0*26);$")
    refs = F.concat(F.filter(refs, lambda ref: ~ampersand(ref)), F.filter(refs, ampersand))
    out = F.aggregate(refs, out, one)
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def paragraph_pieces(html: Column) -> Column:
    """Array of the raw text after each ``<p>`` start tag; element k is paragraph k."""
    visible = F.regexp_replace(html, _HIDDEN, "")
    return F.split(visible, _P_START)


def clean_paragraph(piece: Column) -> Column:
    """Cut a piece at its paragraph end, strip tags, decode references, collapse blanks."""
    body = F.regexp_replace(piece, _P_END, "")
    body = F.regexp_replace(body, _BR, " ")
    body = F.regexp_replace(body, _ANY_TAG, "")
    body = decode_char_refs(body)
    body = F.regexp_replace(body, r"(?U)\s+", " ")
    return F.trim(body)


def stretches(text: Column) -> Column:
    """Lower-case the text and cut it into Han and non-Han letter/digit stretches."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{HAN_STRETCH}|{OTHER_STRETCH}"), 0)


def is_han(stretch: Column) -> Column:
    return stretch.rlike(f"^{HAN_STRETCH}$")


def csv_field(value: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote, CR or LF; null is empty."""
    text = value.cast("string")
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def raw_field(value: Column) -> Column:
    """One field of a raw comma join: the text as is, null as empty."""
    return F.coalesce(value.cast("string"), F.lit(""))


def parse_int32(text: Column) -> Column:
    """Trim blanks; an optional sign and ASCII digits that fit 32 bits give the int."""
    t = F.regexp_replace(text, r"^[ \t\n\r\f\u000b]+|[ \t\n\r\f\u000b]+$", "")
    ok = t.rlike(r"^[+-]?[0-9]+$")
    return F.when(ok, t.try_cast("int")).otherwise(F.lit(None).cast("int"))
