"""Column expressions for one-element-per-line XML dumps.

A dump line holds a single self-closing element such as
``<row Id="7" PostTypeId="1" CreationDate="2012-03-04T05:06:07.089" Tags="&lt;a&gt;&lt;b&gt;" />``.
One regular expression cuts it into its attributes; names, values and the check that nothing else
is on the line all come from those pieces.  The expression loops possessively over character
classes, which Java runs iteratively: long bodies cost linear time and no stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[ \t\r\n]"
# The characters that XML lets a name begin with, and those that may follow.
_NAME_START = (
    r"A-Za-z_:\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}\x{200D}\x{2070}-\x{218F}"
    r"\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_NAME = rf"[{_NAME_START}][-{_NAME_START}0-9.\xB7\x{{300}}-\x{{36F}}\x{{203F}}\x{{2040}}]*+"
# Control characters that XML allows nowhere.  Listed one by one, Java tests them with one table lookup.
_CONTROLS = "".join(f"\\x{code:02X}" for code in range(32) if code not in (9, 10, 13))
_ATTRIBUTE = f"{_WS}++{_NAME}{_WS}*+={_WS}*+(?:\"[^\"<{_CONTROLS}]*+\"|'[^'<{_CONTROLS}]*+')"

# A '&' that starts neither one of the five predefined entities nor a numeric reference.
_STRAY_AMPERSAND = "&(?!(?:lt|gt|amp|quot|apos|#[0-9]++|#x[0-9a-fA-F]++);)"

# The five predefined XML entities.  '&amp;' is decoded last, so its '&' starts nothing new.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def attributes(line: Column) -> Column:
    """The attributes of the line's element, each as written: white space, name, '=' and quoted value."""
    return F.regexp_extract_all(line, F.lit(_ATTRIBUTE), F.lit(0))


def attribute_names(attrs: Column) -> Column:
    return F.transform(attrs, lambda a: F.btrim(F.substring_index(a, "=", 1), F.lit(" \t\r\n")))


def attribute_values(attrs: Column) -> Column:
    """The values between their quotes, not decoded, in the order of :func:`attribute_names`."""

    def value(attr: Column) -> Column:
        quoted = F.ltrim(F.substr(attr, F.instr(attr, "=") + 1), F.lit(" \t\r\n"))
        return F.substr(quoted, F.lit(2), F.length(quoted) - 2)

    return F.transform(attrs, value)


def _reference_code(digits: Column) -> Column:
    """Code point of a numeric reference body (``x41`` or ``65``); null when it cannot be one.

    Lengths are checked before converting, so no value can overflow.
    """
    is_hex = digits.startswith("x")
    body = F.regexp_replace(F.when(is_hex, F.substring(digits, 2, 1 << 20)).otherwise(digits), "^0+", "")
    fits = F.length(body) <= F.when(is_hex, F.lit(6)).otherwise(F.lit(7))
    number = F.when(is_hex, F.conv(body, 16, 10)).otherwise(body)
    return F.when(F.length(body) == 0, F.lit(0).cast("bigint")).when(fits, number.try_cast("bigint"))


def _is_xml_char(code: Column) -> Column:
    """True for code points XML allows in text (tab, line feed, carriage return and the Char ranges)."""
    return F.coalesce(
        code.isin(9, 10, 13)
        | code.between(0x20, 0xD7FF)
        | code.between(0xE000, 0xFFFD)
        | code.between(0x10000, 0x10FFFF),
        F.lit(False),
    )


def is_single_element(line: Column, attrs: Column, name: str = "row") -> Column:
    """True when ``line``, whose :func:`attributes` are ``attrs``, is one well-formed ``<name .../>`` element.

    Truncated lines, junk after ``/>``, comments, other elements, an attribute name used twice, a
    ``&`` that starts no entity and references to characters XML does not allow all give false.
    """
    element = F.ltrim(line, F.lit(" \t\r\n"))
    start = F.concat(F.lit(f"<{name}"), F.array_join(attrs, ""))
    end = F.substr(element, F.length(start) + 1)
    names = attribute_names(attrs)
    refs = F.regexp_extract_all(line, F.lit("&#(x[0-9a-fA-F]++|[0-9]++);"), F.lit(1))
    return (
        element.startswith(start)
        & end.rlike(rf"\A{_WS}*+/>{_WS}*+\z")
        & (F.size(F.array_distinct(names)) == F.size(names))
        & ~line.contains("\ufffe")
        & ~line.contains("\uffff")
        & ~line.rlike(_STRAY_AMPERSAND)
        & F.forall(F.transform(F.array_distinct(refs), _reference_code), _is_xml_char)
    )


def _decode_entities(text: Column) -> Column:
    for entity, char in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def xml_unescape(value: Column) -> Column:
    """Decode an attribute value: references and entities; a literal line break or tab is a space.

    Meant for lines accepted by :func:`is_single_element`.  On others, a reference to a character
    XML does not allow gives the replacement character instead of failing the job.
    """
    parts = F.split(F.translate(value, "\t\r\n", "   "), "&#")
    # Every part but the first starts with the rest of a numeric reference.
    references = F.transform(
        F.slice(parts, 2, F.size(parts)),
        lambda p: F.struct(
            _reference_code(F.substring_index(p, ";", 1)).alias("code"),
            F.substr(p, F.instr(p, ";") + 1).alias("rest"),
        ),
    )

    def decoded(ref: Column) -> Column:
        utf32 = F.unhex(F.lpad(F.hex(ref["code"]), 8, "0"))
        char = F.when(_is_xml_char(ref["code"]), F.decode(utf32, "UTF-32")).otherwise(F.lit("\ufffd"))
        return F.concat(char, _decode_entities(ref["rest"]))

    return F.concat(_decode_entities(F.element_at(parts, 1)), F.array_join(F.transform(references, decoded), ""))


def decoded_values(names: Column, values: Column, wanted: list[str]) -> Column:
    """The decoded values of the ``wanted`` attributes, in that order; null where one is absent."""
    raw = [F.get(values, F.array_position(names, name).cast("int") - 1) for name in wanted]
    return F.transform(F.array(*raw), xml_unescape)
