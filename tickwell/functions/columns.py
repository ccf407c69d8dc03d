"""Column functions that add a derived column to every row of a table.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field in a surrogate key (non-legacy mode); it must
# equal the text existing warehouses used, or their keys would not match ours.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Earth radius in miles and the miles-to-kilometres factor of the distance function.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(fields: Sequence[str | Column], nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'.

    A NULL field becomes '' in legacy mode (``nulls_as_empty``), otherwise the
    SURROGATE_KEY_NULL text.
    """
    null_text = F.lit("" if nulls_as_empty else SURROGATE_KEY_NULL)
    parts = [F.coalesce(_col(f).cast("string"), null_text) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(fields: Sequence[str | Column]) -> Column:
    """Sum of the fields with NULL counted as 0 (NaN still propagates)."""
    terms = [F.coalesce(_col(f), F.lit(0)) for f in fields]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def safe_subtract(fields: Sequence[str | Column]) -> Column:
    """First field minus the others, NULL counted as 0."""
    terms = [F.coalesce(_col(f), F.lit(0)) for f in fields]
    total = terms[0]
    for term in terms[1:]:
        total = total - term
    return total


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL for a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def width_bucket(expr: str | Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: 0 below the range, num_buckets + 1 from max_value up, NULL for NULL or NaN."""
    value = _col(expr)
    bucket = F.width_bucket(value, F.lit(min_value), F.lit(max_value), F.lit(num_buckets))
    return F.when(~F.isnan(value), bucket).cast("bigint")


def haversine_distance(
    lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column, unit: str = "mi"
) -> Column:
    """Great-circle distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    rad = math.pi / 180.0
    p1, p2 = _col(lat1) * rad, _col(lat2) * rad
    dlat = (_col(lat2) - _col(lat1)) * rad
    dlon = (_col(lon2) - _col(lon1)) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def _without(text: Column, *parts: str) -> Column:
    """``text`` without any of ``parts``, deleted one after the other."""
    for part in parts:
        text = F.replace(text, F.lit(part), F.lit(""))
    return text


def url_host(url: str | Column) -> Column:
    """Host of a URL, port included: what follows the scheme, up to the first '/' or '?'."""
    return F.regexp_extract(_without(_col(url), "android-app://", "http://", "https://"), r"^[^/?]*", 0)


def url_path(url: str | Column) -> Column:
    """Path of a URL without its leading slash, cut at the first later '?'.

    With no '/' the path is '' when a '?' is present and the whole text otherwise.
    """
    rest = _without(_col(url), "http://", "https://")
    path = F.regexp_extract(rest, r"^[^/]*/([^?]*)", 1)
    return F.when(rest.contains("/"), path).when(rest.contains("?"), F.lit("")).otherwise(rest)


def url_parameter(url: str | Column, name: str) -> Column:
    """Value after the first '<name>=' up to the next '&'; NULL when absent or empty."""
    return F.nullif(F.regexp_extract(_col(url), f"{re.escape(name)}=([^&]*)", 1), F.lit(""))
