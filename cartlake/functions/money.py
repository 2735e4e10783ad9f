"""Exact decimal arithmetic for prices, amounts and percentages.

Results are rounded half away from zero and are null on overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_replace, translate, try_divide, when

from cartlake.functions.base import ColumnOrName, as_column, expression

PRICE_TYPE = "decimal(25,9)"
MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,9)"

_ARABIC_DECIMAL_SEPARATOR = "\u066b"


@expression
def _clean_price_text(text: ColumnOrName) -> Column:
    return regexp_replace(
        translate(text, _ARABIC_DECIMAL_SEPARATOR, ","), "[^0-9.,]+", ""
    )


@expression
def has_decimal_comma(text: ColumnOrName) -> Column:
    """Check whether a price ends in a comma and one or two digits. Three digits imply a thousands separator."""
    return _clean_price_text(text).rlike(r",[0-9]{1,2}\z")


@expression
def parse_price(text: ColumnOrName) -> Column:
    """Parse a price in European, US or Arabic notation, ignoring signs, symbols and spaces."""
    cleaned = _clean_price_text(text)
    eu_price = translate(cleaned, ",.", ".")
    us_price = translate(cleaned, ",", "")
    return (
        when(has_decimal_comma(text), eu_price).otherwise(us_price).try_cast(PRICE_TYPE)
    )


@expression
def line_amounts(quantity: ColumnOrName, price: ColumnOrName) -> tuple[Column, Column]:
    """Return the unit price and line amount. The amount is computed from the unrounded price."""
    quantity = as_column(quantity)
    price = as_column(price)
    # Spark reduces the scale when a product's precision exceeds 38. For any amount that fits MONEY_TYPE,
    # either the quantity or the price fits a narrower type, so one of these two products is exact.
    narrow_quantity_amount = quantity.try_cast("decimal(12,0)") * price
    narrow_price_amount = quantity.cast("decimal(19,0)") * price.try_cast(
        "decimal(18,9)"
    )
    return price.try_cast(MONEY_TYPE), coalesce(
        narrow_quantity_amount, narrow_price_amount
    ).try_cast(MONEY_TYPE)


@expression
def at_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount using the given exchange rate."""
    return (as_column(amount) * as_column(rate).cast(RATE_TYPE)).try_cast(MONEY_TYPE)


@expression
def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return the count ``part`` as a percentage of ``whole``, rounded half up, or null if ``whole`` is 0."""
    numerator = as_column(part).cast("decimal(16,0)") * 100
    return F.round(
        try_divide(numerator, as_column(whole).cast("decimal(16,0)")), places
    ).cast("double")
