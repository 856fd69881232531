"""Scalar column functions: address lines, date and time keys, week numbers,
text helpers, great-circle distance and vector similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "join_address", "default_if_null", "extract_title", "strip_unicode",
    "stripped_length", "excerpt", "file_stem", "format_currency", "date_key",
    "time_key", "date_parts", "sunday_week", "build_date", "ratio", "log_scale",
    "haversine", "EARTH_RADIUS_MILES", "cosine_similarity", "dot", "norm",
    "edit_metadata", "json_field", "round_half_even",
]

EARTH_RADIUS_MILES = 3958.8

# Unicode whitespace at either end of a string (Python's str.strip set).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_address(line1: Column | str, line2: Column | str) -> Column:
    """line1 alone when line2 is null, else line1, a space and line2.  A null
    line1 gives null; an empty line2 leaves a trailing space."""
    l1, l2 = col_of(line1), col_of(line2)
    return F.when(l2.isNull(), l1).otherwise(F.concat(l1, F.lit(" "), l2))


def default_if_null(c: Column | str, value) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def extract_title(name: Column | str) -> Column:
    """Second ', '-separated field of a name, up to its first full stop."""
    second = F.get(F.split(col_of(name), ", "), 1)
    return F.substring_index(second, ".", 1)


def strip_unicode(text: Column | str) -> Column:
    """Text without leading and trailing Unicode whitespace."""
    return F.regexp_replace(col_of(text), _OUTER_SPACE, "")


def stripped_length(text: Column | str) -> Column:
    return F.length(strip_unicode(text))


def excerpt(text: Column | str, n: int = 300) -> Column:
    """First n characters, followed by '...' only when the text was cut."""
    t = col_of(text)
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit("..."))).otherwise(t)


def file_stem(path: Column | str) -> Column:
    """File name without its folder or last extension."""
    name = F.regexp_extract(col_of(path), r"([^/\\]*)$", 1)
    return F.regexp_replace(name, r"(.)\.[^.]*$", "$1")


def format_currency(x: Column | str) -> Column:
    """'$' with thousands separators and no decimals."""
    return F.concat(F.lit("$"), F.format_number(col_of(x), 0))


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd of a date or timestamp."""
    c = col_of(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(ts: Column | str) -> Column:
    """Integer HHmmss of a timestamp."""
    c = col_of(ts)
    return (F.hour(c) * 10000 + F.minute(c) * 100 + F.second(c)).cast("int")


def sunday_week(d: Column | str) -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on Sunday
    (ISO weekofyear differs)."""
    c = F.to_date(col_of(d))
    jan1 = F.trunc(c, "year")
    return (F.floor((F.dayofyear(c) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def date_parts(d: Column | str) -> dict[str, Column]:
    c = col_of(d)
    return {
        "year": F.year(c), "quarter": F.quarter(c), "month": F.month(c),
        "day": F.dayofmonth(c), "weekday_name": F.date_format(c, "EEEE"),
    }


def build_date(y, m, d, plus_days: int = 0) -> Column:
    base = F.make_date(col_of(y), col_of(m), col_of(d))
    return F.date_add(base, plus_days) if plus_days else base


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, null where b is zero or null."""
    return F.try_divide(col_of(a), col_of(b))


def log_scale(x: Column | str, inverse: bool = False) -> Column:
    return F.expm1(col_of(x)) if inverse else F.log1p(col_of(x))


def round_half_even(x: Column | str, places: int = 0) -> Column:
    return F.bround(col_of(x), places)


def haversine(lat1, lon1, lat2, lon2, radius: float | None = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance between two points given in degrees.  With
    ``radius=None`` the central angle in radians is returned."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = p2 - p1
    dlon = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    angle = 2 * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    return angle if radius is None else angle * F.lit(radius)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length numeric arrays, in double precision."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def edit_metadata(meta: Column | str, put: dict[str, str] | None = None,
                  drop: list[str] | None = None) -> Column:
    """Add keys to and remove keys from a map<string,string> column."""
    m = col_of(meta)
    if drop:
        m = F.map_filter(m, lambda k, v: ~k.isin(*drop))
    if put:
        pairs = []
        for k, v in put.items():
            pairs += [F.lit(k), F.lit(v)]
        m = F.map_concat(F.map_filter(m, lambda k, v: ~k.isin(*put.keys())), F.create_map(*pairs))
    return m


def json_field(text: Column | str, field: str) -> Column:
    """A top-level field of a JSON object as text; null when the text is not
    JSON or lacks the field."""
    # JSON readers stop after the first value, so the text is read inside an object and
    # inside an array: whatever follows the value breaks at least one of them.
    strict = {"allowSingleQuotes": "false"}
    value = F.from_json(F.concat(F.lit('{"value":'), col_of(text), F.lit("}")), "value string", strict)["value"]
    items = F.from_json(F.concat(F.lit("["), col_of(text), F.lit("]")), "array<string>", strict)
    return F.when(F.size(items) == 1, F.get_json_object(value, f"$.{field}"))

