"""Business rules of the yearly tenure reports, as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report constants and codes.
AGENCY = "FOR"
LEGISLATION = "Forest Act and FRPA"
SPATIAL_FLAG = "Yes"
ENGAGE_PROMPT = "Enter Yes or No"
SOUTH_DISTRICT = "DSI"
DEFAULT_ORGANIZATION = "Westshore Treaty Nations"
IHA_AREA_TYPE = "Important Harvest Area"
ACTIVE = "ACTIVE"
# Editor names containing either spelling mark data-fix edits; the test is case-sensitive.
DATAFIX_MARKERS = ("DATAFIX", "datafix")
GRACE_DAYS = 5
LU_SEP = "; "
ROAD_LU_SEP = ", "
IHA_SEP = "; "
FN_SEP = " & "


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """The reporting year runs from 1 September of the previous year at 00:00 through
    31 August at 00:00, both ends included; later times on 31 August fall in no year."""
    return dt.datetime(year - 1, 9, 1), dt.datetime(year, 8, 31)


def in_reporting_year(col, year: int) -> Column:
    lo, hi = year_bounds(year)
    return _c(col).between(F.lit(str(lo)).cast("timestamp_ntz"), F.lit(str(hi)).cast("timestamp_ntz"))


def reporting_year_of(col) -> Column:
    """The reporting year a timestamp belongs to, or null (null input, or a time after
    00:00 on 31 August)."""
    t = _c(col)
    y = F.year(t)
    gap = (F.month(t) == 8) & (F.dayofmonth(t) == 31) & (t != F.to_timestamp_ntz(F.to_date(t)))
    return F.when(t.isNull() | gap, F.lit(None).cast("int")).otherwise(
        F.when(F.month(t) >= 9, y + 1).otherwise(y).cast("int"))


def in_window_gap(col) -> Column:
    """True for a time after 00:00 on 31 August (in no reporting year)."""
    t = _c(col)
    return (F.month(t) == 8) & (F.dayofmonth(t) == 31) & (t != F.to_timestamp_ntz(F.to_date(t)))


def later_than(a, b, days: int = GRACE_DAYS) -> Column:
    """a is strictly later than b plus a grace period (null on either side is false)."""
    return F.coalesce(_c(a) > _c(b) + F.make_interval(days=F.lit(days)), F.lit(False))


def harvest_status(issue, amend) -> Column:
    """'Amended' when the amendment falls more than the grace period after issue, else 'New'."""
    return F.when(later_than(amend, issue), "Amended").otherwise("New")


def road_status(award, change) -> Column:
    """'New' when the award falls more than the grace period after the last change, else
    'Amended' (equal or missing dates give 'Amended')."""
    return F.when(later_than(award, change), "New").otherwise("Amended")


def counter_status(amendment_id) -> Column:
    """'New' for amendment counter 0, else 'Amended' (a missing counter is 'Amended')."""
    return F.when(_c(amendment_id) == 0, "New").otherwise("Amended")


def region_of(district) -> Column:
    """'South' for the south island district code, else 'North' (null included)."""
    return F.when(_c(district) == SOUTH_DISTRICT, "South").otherwise("North")


def tenure_years(start, end) -> Column:
    """Difference of calendar years, not elapsed time."""
    return (F.year(_c(end)) - F.year(_c(start))).cast("int")


def tenure_label(years) -> Column:
    """Report text for a tenure length: 0 reads '1', missing reads 'N/A'."""
    y = _c(years)
    return F.when(y.isNull(), "N/A").when(y == 0, "1").otherwise(y.cast("string"))


def passes_editor_rule(editor) -> Column:
    """The editor is known and is not a data-fix account (case-sensitive markers)."""
    e = _c(editor)
    cond = e.isNotNull()
    for m in DATAFIX_MARKERS:
        cond = cond & ~e.contains(m)
    return cond


def amendment_label(file_id, permit_id) -> Column:
    """'<file> <permit>' with a missing permit read as empty text (leaving a trailing space)."""
    return F.concat(_c(file_id), F.lit(" "), F.coalesce(_c(permit_id), F.lit("")))


def road_label(file_id, section_id) -> Column:
    return F.concat(_c(file_id), F.lit(" "), F.coalesce(_c(section_id), F.lit("")))


def file_amend_section(label, amendment_id, section_id) -> Column:
    """'<label>, Amendment <n>, Road Associated: <section>' with missing parts as ''."""
    def s(c):
        return F.coalesce(_c(c).cast("string"), F.lit(""))
    return F.concat(s(label), F.lit(", Amendment "), s(amendment_id), F.lit(", Road Associated: "), s(section_id))


def coerce_id(col) -> Column:
    """Numeric id from text or number: failures and nulls become 0, fractions truncate."""
    d = F.try_cast(_c(col).cast("string"), "double")
    return F.coalesce(F.when(~F.isnan(d), d), F.lit(0.0)).cast("long")


def overlap_flag(ids) -> Column:
    """'YES' when the id list is present, else 'NO'."""
    return F.when(_c(ids).isNotNull(), "YES").otherwise("NO")


def stringify_dates(df, names=None):
    """Dates as 'YYYY-MM-DD HH:MM:SS' text, nulls kept; by default every column whose
    name contains DATE."""
    cols = names if names is not None else [c for c in df.columns if "DATE" in c.upper()]
    return df.withColumns({c: F.substring(F.col(c).cast("timestamp_ntz").cast("string"), 1, 19) for c in cols})


def year_bounds_sql(year: int) -> dict:
    """The reporting-year bounds as SQL timestamp text, for the checking SQL templates."""
    lo, hi = year_bounds(year)
    return {"lo": lo.strftime("%Y-%m-%d %H:%M:%S"), "hi": hi.strftime("%Y-%m-%d %H:%M:%S")}
