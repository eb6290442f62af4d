"""Reports on addresses: who holds the public ones, and which ones are free."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.addresses import address_text, with_address, with_range_size
from ..operators.common import live_int
from ..operators.ranges import free_ranges
from ..sources.catalog import Catalog

# 10.0.0.0/8, 172.16.0.0/12, 192.168.0.0/16 and fc00::/7 in hex digits.
PRIVATE_IPV4 = "^(0a|ac1|c0a8)"
PRIVATE_IPV6 = "^f[cd]"


def public_address_register(catalog: Catalog) -> DataFrame:
    """Every public address in use with its port, project and live server.

    An address whose port is gone keeps its row. A port id that recurs gives one row for each
    port row that differs.
    """
    columns = ["network_id", "subnet_id", "ip_address", "port_id"]
    used = with_address(catalog["neutron_ipallocations"].select(*columns), "ip_address", "ip")
    private = F.when(F.col("ip_family") == 4, F.substring("ip_hex", 25, 8).rlike(PRIVATE_IPV4)).otherwise(
        F.col("ip_hex").rlike(PRIVATE_IPV6))
    used = used.where(F.col("ip_family").isNotNull() & ~private).select(*columns).distinct()
    ports = catalog["neutron_ports"].select(F.col("id").alias("port_id"), "device_owner", "device_id", "project_id").distinct()
    servers = live_int(catalog["nova_instances"]).select(F.col("uuid").alias("server_id")).distinct()
    held = used.join(ports, "port_id", "left")
    on_server = F.col("device_owner").startswith("compute:") & (F.col("device_id") == F.col("server_id"))
    return held.join(servers, on_server, "left").select(*columns, "device_owner", "device_id", "project_id", "server_id")


def free_address_ranges(catalog: Catalog) -> DataFrame:
    """Per subnet the longest ranges of addresses that its pools offer and nothing holds.

    Overlapping and adjoining pools count as one. Ranges and addresses that do not parse are
    left out.
    """
    def place(name: str):
        return F.concat(F.lit("0"), F.col(name))

    pools = catalog["neutron_ipallocationpools"].where("subnet_id is not null").select("subnet_id", "first_ip", "last_ip")
    pools = with_address(with_address(pools, "first_ip", "a"), "last_ip", "b").where("a_family = b_family and a_hex <= b_hex")
    used = with_address(catalog["neutron_ipallocations"].select("subnet_id", "ip_address"), "ip_address", "ip")
    found = free_ranges(
        pools.select("subnet_id", F.col("a_family").alias("family"), place("a_hex").alias("first"), place("b_hex").alias("last")),
        used.where("ip_family is not null").select("subnet_id", F.col("ip_family").alias("family"), place("ip_hex").alias("address")),
        ["subnet_id", "family"])
    ends = (address_text(F.col("family"), F.substring(end, 2, 32)).alias(f"{end}_ip") for end in ("first", "last"))
    return with_range_size(found.select("subnet_id", *ends), "first_ip", "last_ip", "size")


PUBLIC_ADDRESS_REGISTER_SQL = """
WITH a AS (SELECT DISTINCT network_id, subnet_id, ip_address, port_id FROM neutron_ipallocations
           WHERE CASE WHEN ip_address LIKE '%:%' THEN NOT regexp_matches(lower(ip_address), '^f[cd][0-9a-f]{2}:')
                      ELSE regexp_full_match(ip_address, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.]|$)){4}')
                           AND NOT regexp_matches(ip_address, '^(10|192[.]168|172[.](1[6-9]|2[0-9]|3[01]))[.]') END)
SELECT DISTINCT a.*, device_owner, device_id, project_id,
       CASE WHEN device_owner LIKE 'compute:%' AND device_id IN (SELECT uuid FROM nova_instances WHERE deleted = 0)
            THEN device_id END AS server_id
FROM a LEFT JOIN neutron_ports p ON p.id = a.port_id
"""
