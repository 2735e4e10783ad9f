"""Extract the product options selected for a cart item, such as alloy and diamond."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, try_variant_get

from cartlake.functions.base import ColumnOrName, as_column, expression
from cartlake.functions.variants import json_scalar


@expression
def item_options(item: ColumnOrName) -> Column:
    """Return a cart item's options as label/value structs, or null if ``option`` is not an array."""
    return try_variant_get(
        item, "$.option", "array<struct<option_label:string,value_label:variant>>"
    )


@expression
def option_value(options: ColumnOrName, label: str) -> Column:
    """Return the value of the first ``item_options`` entry that exactly matches ``label``, or null if none does."""
    options = as_column(options)
    position = array_position(options["option_label"], label).cast("int")
    return json_scalar(get(options["value_label"], position - 1))
