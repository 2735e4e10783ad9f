"""Derive device attributes from user agents and screen resolutions."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lower, split, when

from cartlake.functions.base import ColumnOrName, expression
from cartlake.functions.casts import to_long

DEVICE_TYPES = ("Mobile", "Tablet", "Desktop", "Unknown")

# Substrings of the lowercased user agent that identify each device type.
_TABLET_KEYWORDS = ("ipad", "tablet", "kindle", "silk")
_TABLET_MODEL_PATTERN = "sm-t[0-9]"
_MOBILE_KEYWORDS = ("mobi", "iphone", "ipod", "windows phone")
_BOT_KEYWORDS = ("bot", "crawler", "spider", "headless", "slurp")


def _contains_any(text: Column, keywords: tuple[str, ...]) -> Column:
    condition = text.contains(keywords[0])
    for keyword in keywords[1:]:
        condition |= text.contains(keyword)
    return condition


@expression
def device_type(user_agent: ColumnOrName) -> Column:
    """Classify a user agent as one of ``DEVICE_TYPES``. Android without a mobile token counts as a tablet."""
    ua = lower(user_agent)
    is_android_tablet = ua.contains("android") & ~ua.contains("mobi")
    return (
        when(
            _contains_any(ua, _TABLET_KEYWORDS)
            | is_android_tablet
            | ua.rlike(_TABLET_MODEL_PATTERN),
            "Tablet",
        )
        .when(_contains_any(ua, _MOBILE_KEYWORDS), "Mobile")
        .when(ua.isNotNull(), "Desktop")
        .otherwise("Unknown")
    )


@expression
def is_bot(user_agent: ColumnOrName) -> Column:
    """Check whether the user agent contains a bot keyword. Null returns false."""
    return _contains_any(lower(user_agent), _BOT_KEYWORDS).eqNullSafe(True)


@expression
def screen_size(resolution: ColumnOrName) -> tuple[Column, Column]:
    """Parse a ``WxH`` resolution into width and height. Each is null if missing or not an integer."""
    dimensions = split(resolution, "x")
    return to_long(get(dimensions, 0)), to_long(get(dimensions, 1))
