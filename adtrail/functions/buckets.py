"""Report categories for carrier, network, device type and operating system.

Matching is exact and case-sensitive; anything unmatched, including null and
space-padded text, falls into the catch-all category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catch-all category ("other").
OTHER = "其他"

# Carrier names kept as their own category: China Mobile, China Unicom, China Telecom.
CARRIERS = ("移动", "联通", "电信")

# Network types kept as their own category.
NETWORKS = ("2G", "3G", "4G", "Wifi")

# Device types: 1 phone, 2 tablet.
DEVICE_TYPES = {1: "手机", 2: "平板"}

# Operating systems: 1 Android, 2 iOS.
OPERATING_SYSTEMS = {1: "Android", 2: "IOS"}


def _keep_if_in(column: str, values: tuple[str, ...]) -> Column:
    c = F.col(column)
    return F.when(c.isin(*values), c).otherwise(F.lit(OTHER))


def _code_to_name(column: str, names: dict[int, str]) -> Column:
    expr = None
    for code, name in names.items():
        cond = F.col(column) == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER))


def carrier_bucket() -> Column:
    """``ispname`` if it is one of the three carriers, else 其他."""
    return _keep_if_in("ispname", CARRIERS)


def network_bucket() -> Column:
    """``networkmannername`` if it is 2G, 3G, 4G or Wifi, else 其他."""
    return _keep_if_in("networkmannername", NETWORKS)


def device_type_bucket() -> Column:
    """手机 for device type 1, 平板 for 2, else 其他."""
    return _code_to_name("devicetype", DEVICE_TYPES)


def os_bucket() -> Column:
    """Android for client 1, IOS for 2, else 其他."""
    return _code_to_name("client", OPERATING_SYSTEMS)
