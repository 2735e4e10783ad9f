"""Identity resolution across accounts, devices and email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, count, lit

from cartlake.functions.keys import device_hash, email_hash, user_hash
from cartlake.operators.graphs import connected_components
from cartlake.operators.joins import lookup
from cartlake.operators.staging import clean_columns

_HASH_LENGTH = 64


def resolve_identities(events: DataFrame, salt: str) -> DataFrame:
    """Map each hashed identifier to a ``person_id``, grouping identifiers connected through shared events."""
    id_columns = ("user_id_db", "device_id", "email_address")
    hashes = {
        "user": user_hash("user_id_db", salt),
        "device": device_hash("device_id", salt),
        "email": email_hash("email_address", salt),
    }
    # A node ID is the hash followed by the identifier kind, so the smallest node has the smallest hash.
    nodes = array(
        *(concat(id_hash, lit(id_kind)) for id_kind, id_hash in hashes.items())
    )
    edges = (
        clean_columns(events.select(*id_columns).distinct(), *id_columns)
        .select(nodes.alias("nodes"))
        .selectExpr("array_min(nodes) AS a", "explode_outer(nodes) AS b")
        .filter("b IS NOT NULL")
    )
    components = connected_components(edges)
    return lookup(
        components, components.groupBy("leader").count(), ["leader"]
    ).selectExpr(
        f"substring(node, {_HASH_LENGTH + 1}) AS id_kind",
        f"left(node, {_HASH_LENGTH}) AS id_hash",
        f"left(leader, {_HASH_LENGTH}) AS person_id",
        "count AS person_size",
    )


def customers_per_person(orders: DataFrame, identities: DataFrame) -> DataFrame:
    """Count purchasers and their orders, grouped by the number of customer IDs that resolve to each person."""
    customers = (
        orders.selectExpr(
            "if(is_registered, 'user', 'device') AS id_kind",
            "customer_id_hash AS id_hash",
        )
        .groupBy("id_kind", "id_hash")
        .count()
    )
    return (
        customers.join(identities, ["id_kind", "id_hash"])
        .groupBy("person_id")
        .agg(count("*").alias("customers_per_person"), F.sum("count").alias("orders"))
        .groupBy("customers_per_person")
        .agg(count("*").alias("person_count"), F.sum("orders").alias("order_count"))
    )
