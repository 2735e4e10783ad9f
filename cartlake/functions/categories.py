"""Map the storefronts' free-text product categories to standard groups."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from cartlake.functions.base import ColumnOrName, expression

UNKNOWN_GROUP = "Unknown"
CATEGORY_GROUPS = (
    "Rings",
    "Necklaces",
    "Earrings",
    "Bracelets",
    "Sets",
    "Other",
    UNKNOWN_GROUP,
)

# "Home" in the storefront languages. This is the breadcrumb value for pages without a category.
_HOME_PAGE_NAMES = (
    "home",
    "startseite",
    "acasă",
    "hem",
    "accueil",
    "inicio",
    "hjem",
    "etusivu",
    "startpagina",
)

# Matched against the lowercased category. The first match wins, so earrings must precede rings.
_GROUP_PATTERNS = {
    "Earrings": "earring",
    "Rings": "ring",
    "Necklaces": "necklace|pendant",
    "Bracelets": "bracelet|bangle",
    "Sets": r"(?U)\bset\b",
}


@expression
def category_group(category: ColumnOrName) -> Column:
    """Map a cleaned category name to one of ``CATEGORY_GROUPS``."""
    name = lower(category)
    group = when(name.isNull() | name.isin(*_HOME_PAGE_NAMES), UNKNOWN_GROUP)
    for label, pattern in _GROUP_PATTERNS.items():
        group = group.when(name.rlike(pattern), label)
    return group.otherwise("Other")
