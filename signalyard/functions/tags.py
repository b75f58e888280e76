"""Column expressions over tag lists and post dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The post dump's date layout: zoneless, millisecond precision (read as UTC).
POST_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
_POST_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def split_tags(tags: Column) -> Column:
    """``<a><b>`` -> ``[a, b]``.

    A name runs from a ``<`` to the next ``>``, and the next name starts after it.  Case and repeats
    are kept, empty names are dropped, and an absent or empty string gives ``[]``.
    """
    names = F.regexp_extract_all(F.coalesce(tags, F.lit("")), F.lit("<([^>]*+)>"), 1)
    return F.filter(names, lambda n: n != "")


def parse_post_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss.SSS`` as UTC; null when the text is not a real time.

    A ``Z`` is appended and parsed as the zone, so the result does not depend on the session's
    time zone; the calendar check is strict (no month 13, no Feb 30).
    """
    utc = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(POST_DATE_FORMAT + "X"))
    return F.when(text.rlike(_POST_DATE_SHAPE), utc)


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp in the session zone, which the table readers set to UTC."""
    return F.date_format(ts, "yyyy-MM")


def other_tags(tags: Column, topic: Column | str) -> Column:
    """Remove only the first occurrence of ``topic``; further copies and all other tags stay.

    Posts without the topic keep their whole list.
    """
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    first = F.array_position(tags, topic_col)
    return F.filter(tags, lambda _x, i: (i + 1) != first)


def integer_text(text: Column) -> Column:
    """True when the text is a plain decimal integer (optional sign, digits only)."""
    return text.rlike(r"\A[+-]?[0-9]+\z")
