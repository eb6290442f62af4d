"""Free address ranges against marking every address of small subnets."""

from __future__ import annotations

import ipaddress
import os
import random

from cloudgauge import queries as q
from cloudgauge.plans.addressing import free_address_ranges
from cloudgauge.sources.catalog import Catalog
from cloudgauge.sources.schemas import TABLES


def catalog(spark, pools, used):
    def frame(table, rows):
        schema = TABLES[table].schema
        return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)

    return Catalog(spark, {
        "neutron_ipallocationpools": frame("neutron_ipallocationpools", [
            {"id": str(n), "subnet_id": s, "first_ip": a, "last_ip": b} for n, (s, a, b) in enumerate(pools)]),
        "neutron_ipallocations": frame("neutron_ipallocations", [
            {"subnet_id": s, "ip_address": a, "network_id": "n"} for s, a in used])})


def marked(pools, used):
    """Sizes of the free runs by subnet and first address."""
    free = {}
    for subnet, first, last in pools:
        a, b = ipaddress.ip_address(first), ipaddress.ip_address(last)
        free.setdefault((subnet, a.version), set()).update(range(int(a), int(b) + 1))
    for subnet, address in used:
        a = ipaddress.ip_address(address)
        free.get((subnet, a.version), set()).discard(int(a))
    runs = {}
    for (subnet, version), left in free.items():
        kind = ipaddress.IPv4Address if version == 4 else ipaddress.IPv6Address
        for start in (n for n in left if n - 1 not in left):
            end = start
            while end + 1 in left:
                end += 1
            runs[subnet, str(kind(start)), str(kind(end))] = float(end - start + 1)
    return runs


def found(df):
    rows = df.collect()
    runs = {(r.subnet_id, r.first_ip, r.last_ip): r["size"] for r in rows}
    assert len(runs) == len(rows)
    return runs


def test_random_subnets(spark):
    rng = random.Random(5)
    pools, used = [], []
    for n in range(40):
        kind, top = rng.choice([(ipaddress.IPv4Address, 1 << 32), (ipaddress.IPv6Address, 1 << 128)])
        base = rng.choice([0, top - 64, rng.randrange(top - 64), (top >> 1) - 32])
        for _ in range(rng.randint(1, 3)):
            a, b = sorted(rng.randrange(64) for _ in range(2))
            pools.append((f"s{n}", str(kind(base + a)), str(kind(base + b))))
        used += [(f"s{n}", str(kind(base + rng.randrange(64)))) for _ in range(rng.randint(0, 30))]
    assert found(free_address_ranges(catalog(spark, pools, used))) == marked(pools, used)


def test_odd_rows(spark):
    pools = [("a", "10.0.0.1", "10.0.0.4"), ("a", "10.0.0.5", "10.0.0.9"), ("a", "::a00:1", "::a00:2"), ("a", "10.0.0.9", "10.0.0.8"),
             ("a", "10.0.0.20", "::1"), (None, "10.0.0.1", "10.0.0.2"), ("b", "x", "10.0.0.1"), ("c", "::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff")]
    used = [("a", "10.0.0.7"), ("a", "10.0.0.7"), ("a", "0:0::a00:2"), ("a", "10.0.0.07"), (None, "10.0.0.3"), ("b", "10.0.0.1")]
    assert found(free_address_ranges(catalog(spark, pools, used))) == {
        ("a", "10.0.0.1", "10.0.0.6"): 6, ("a", "10.0.0.8", "10.0.0.9"): 2, ("a", "::a00:1", "::a00:1"): 1,
        ("c", "::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"): 2.0 ** 128}
    assert found(free_address_ranges(catalog(spark, [], used))) == {}


def test_sizes_add_up(spark, data_dir):
    """Over whole tables: free and taken addresses together are those offered."""
    folder = os.path.join(data_dir, "sf0.01")
    pools = [tuple(r) for r in spark.read.parquet(f"{folder}/neutron_ipallocationpools.parquet")
             .select("subnet_id", "first_ip", "last_ip").where("subnet_id is not null and first_ip not like '%:%'").collect()]
    used = [tuple(r) for r in spark.read.parquet(f"{folder}/neutron_ipallocations.parquet")
            .select("subnet_id", "ip_address").where("ip_address not like '%:%'").collect()]
    got = {run: size for run, size in found(q.free_address_ranges(spark, folder)).items() if ":" not in run[1]}
    small = [(s, a, b) for s, a, b in pools if int(ipaddress.ip_address(b)) - int(ipaddress.ip_address(a)) < 1 << 17]
    subnets = {s for s, *_ in small} - {p[0] for p in set(pools) - set(small)}
    assert subnets and {run: size for run, size in got.items() if run[0] in subnets} == marked(
        [p for p in small if p[0] in subnets], used)
