"""The shop's business rules as Column expressions.

Bands are tested in the order written and a NULL input takes the final
("else") label. Thresholds are parameters with the shop's values as defaults.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.functions.text import title_case, trim_spaces


def band(value: Column, bands: list[tuple[Column | None, str]], default: str) -> Column:
    """First matching band wins; NULL conditions fall through to ``default``."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


# --- customers ---------------------------------------------------------------

def customer_name(first: Column, last: Column) -> Column:
    """Title case of trim(first + ' ' + last); NULL when either part is NULL."""
    return title_case(trim_spaces(F.concat(first, F.lit(" "), last)))


def gender_code(g: Column) -> Column:
    """'male' → M, 'female' → F after trimming and lower-casing; else NULL."""
    norm = F.lower(trim_spaces(g))
    return F.when(norm == "male", "M").when(norm == "female", "F")


# Days since signup: customer segment thresholds, highest first.
SEGMENT_BANDS = [(730, "Super Loyal"), (365, "Loyal"), (180, "Champion"), (90, "Regular"), (45, "New")]
SEGMENT_DEFAULT = "Very New"


def days_between(start: Column, end: Column) -> Column:
    """Signed number of days from ``start`` to ``end``."""
    return F.datediff(end, start)


def customer_segment(days: Column, bands=SEGMENT_BANDS, default=SEGMENT_DEFAULT) -> Column:
    return band(days, [(days > lo, label) for lo, label in bands], default)


def years_between(start: Column, end: Column) -> Column:
    """Calendar years crossed: year(end) − year(start)."""
    return F.year(end) - F.year(start)


# Age bands (inclusive ranges), then the open top band.
AGE_BANDS = [(13, 19, "Teenage"), (20, 30, "Young Adult"), (31, 40, "Adult"), (41, 59, "Mid Age")]
SENIOR_ABOVE = 59
SENIOR_LABEL = "Senior Citizen"
AGE_DEFAULT = "Unknown"


def age_group(age: Column) -> Column:
    bands = [(age.between(lo, hi), label) for lo, hi, label in AGE_BANDS]
    bands.append((age > SENIOR_ABOVE, SENIOR_LABEL))
    return band(age, bands, AGE_DEFAULT)


# --- products ----------------------------------------------------------------

def profit_percent_exact(sale: Column, cost: Column) -> Column:
    """(sale − cost) × 100 / sale, unrounded; NULL when sale is 0 or NULL."""
    return F.try_divide((sale - cost) * F.lit(Decimal(100)), F.nullif(sale, F.lit(0)))


STOCK_BANDS = [(100, "High Stock"), (50, "Medium"), (25, "Low Stock")]
STOCK_DEFAULT = "Out of Stock"


def stock_status(qty: Column) -> Column:
    return band(qty, [(qty > lo, label) for lo, label in STOCK_BANDS], STOCK_DEFAULT)


PRICE_BANDS = [(1000, "Luxury"), (750, "Premium"), (500, "High Price"), (250, "In Budget"), (100, "Economy")]
PRICE_DEFAULT = "Low Price"


def price_segment(sale: Column) -> Column:
    return band(sale, [(sale > lo, label) for lo, label in PRICE_BANDS], PRICE_DEFAULT)


MARGIN_BANDS = [(50, "High Margin"), (25, "Medium Margin")]
MARGIN_DEFAULT = "Low Margin"


def margin_category(percent_unrounded: Column) -> Column:
    return band(percent_unrounded, [(percent_unrounded > lo, label) for lo, label in MARGIN_BANDS],
                MARGIN_DEFAULT)


# --- sales lines -------------------------------------------------------------

def discounts_flag(discounts: Column) -> Column:
    return F.when(discounts > 0, "Discounted").otherwise("Full Price")


ORDER_SIZE_BANDS = [(10, "Bulk Order"), (5, "Mid Size"), (2, "Small Order")]
ORDER_SIZE_DEFAULT = "Single Order"


def order_size(qty: Column) -> Column:
    return band(qty, [(qty >= lo, label) for lo, label in ORDER_SIZE_BANDS], ORDER_SIZE_DEFAULT)


# --- reports -----------------------------------------------------------------

def day_type(d: Column) -> Column:
    """Weekend for Saturday and Sunday (Spark weekday 7 and 1), else Weekday."""
    return F.when(F.dayofweek(d).isin(1, 7), "Weekend").otherwise("Weekday")


def growth_trend(rounded_percent: Column) -> Column:
    return F.when(rounded_percent > 0, "Growth").when(rounded_percent < 0, "Decline").otherwise("No Change")


def month_label(d: Column) -> Column:
    """English three-letter month, hyphen, four-digit year, e.g. Mar-2024."""
    return F.date_format(d, "MMM-yyyy")


def clean_category_name(name: Column) -> Column:
    return title_case(trim_spaces(name))
