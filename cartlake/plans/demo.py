"""Demo shop settings, used as defaults by the ``(spark, data_dir)`` functions.

The jobs that publish tables have no such defaults. The salt is public: never hash real data with it.
"""

from datetime import UTC, datetime

SALT = "demo-salt"

# The substring that identifies the shop's own hosts, and the English storefronts that products are fetched from.
BRAND = "gemshop"
PREFERRED_HOSTS = (
    "www.gemshop.example",
    "qn.gemshop.example",
    "qo.gemshop.example",
    "zz.gemshop.example",
)

RUN_ID = "run_manual"
RUN_TIME = datetime(2021, 2, 1, tzinfo=UTC)
