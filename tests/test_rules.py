"""Edge rules of the metric jobs: liveness, vocabularies, truncation, repeats, overflow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cloudgauge.plans import cinder, neutron, nova, reports
from cloudgauge.sources.catalog import Catalog
from cloudgauge.sources.schemas import TABLES

AS_OF = dt.datetime(2027, 1, 1, 12, 0, 0)


def _clock():
    return F.lit("2027-01-01 12:00:00").cast("timestamp_ntz")


def _catalog(spark, tables):
    frames = {}
    for name, rows in tables.items():
        schema = TABLES[name].schema
        frames[name] = spark.createDataFrame(
            [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    return Catalog(spark, frames, {}, set(frames))


def test_heartbeat_limits(spark):
    ages = {"h60": 60, "h61": 61, "future": -30, "never": None}
    rows = [{"id": i, "host": h, "binary": "cinder-volume", "deleted": False, "uuid": h,
             "updated_at": None if a is None else AS_OF - dt.timedelta(seconds=a)}
            for i, (h, a) in enumerate(ages.items())]
    cat = _catalog(spark, {"cinder_services": rows})
    got = {r["hostname"]: r["value"] for r in cinder.agent_metrics(cat, _clock()).wide().collect()}
    assert got == {"h60": 1.0, "h61": 0.0, "future": 1.0, "never": 0.0}
    agents = [{"id": h, "agent_type": "x", "binary": "b", "host": h, "admin_state_up": True,
               "heartbeat_timestamp": AS_OF - dt.timedelta(seconds=a)}
              for h, a in (("n75", 75), ("n76", 76))]
    cat = _catalog(spark, {"neutron_agents": agents})
    got = {r["hostname"]: r["value"] for r in neutron.agent_metrics(cat, _clock()).wide().collect()}
    assert got == {"n75": 1.0, "n76": 0.0}
    # The router's L3 agent must be strictly younger than 75 seconds.
    cat = _catalog(spark, {
        "neutron_agents": agents,
        "neutron_ha_router_agent_port_bindings": [
            {"port_id": "p1", "router_id": "r1", "l3_agent_id": "n75", "state": "active"}]})
    assert neutron.l3_agent_metrics(cat, _clock()).wide().first()["value"] == 0.0


def test_large_sizes_do_not_overflow(spark):
    node = {"id": 1, "host": "h", "hypervisor_hostname": "h", "hypervisor_type": "QEMU",
            "hypervisor_version": 1, "vcpus": 256, "vcpus_used": 0, "memory_mb": 2_000_000_000,
            "memory_mb_used": 0, "local_gb": 2_000_000_000, "local_gb_used": 0,
            "free_disk_gb": 940, "deleted": 0}
    got = {r["metric"]: r["value"] for r in
           nova.hypervisor_metrics(_catalog(spark, {"nova_compute_nodes": [node]})).wide().collect()}
    assert got["local_storage_available_bytes"] == 2_000_000_000 * 2.0 ** 30
    assert got["free_disk_bytes"] == 940 * 2.0 ** 30


def test_repeated_quota_rows(spark):
    quotas = [
        {"id": 1, "deleted": False, "project_id": "p", "resource": "gigabytes", "hard_limit": 10},
        {"id": 2, "deleted": False, "project_id": "p", "resource": "gigabytes", "hard_limit": None},
        {"id": 3, "deleted": False, "project_id": "p", "resource": "gigabytes_fast", "hard_limit": 7},
        {"id": 4, "deleted": False, "project_id": "p", "resource": "gigabytes_fast", "hard_limit": 9}]
    cat = _catalog(spark, {"cinder_quotas": quotas, "cinder_quota_usages": [],
                           "cinder_volume_types": [{"id": "t", "deleted": False, "name": "fast"}]})
    limits = {r["metric"]: r["value"] for r in cinder.limit_metrics(cat).wide().collect()}
    # The largest id wins and its NULL limit reads as 0, not as the default.
    assert limits["limits_volume_max_gb"] == 0.0
    per_type = [r["value"] for r in cinder.volume_type_quota_metrics(cat).wide().collect()]
    # Per volume type the smallest id wins.
    assert per_type == [7.0]


def test_unparsable_cidrs_in_pools(spark):
    def cloud(subnet_cidrs, prefixes):
        subnets = [{"id": f"s{i}", "network_id": "n", "ip_version": 4, "cidr": c,
                    "subnetpool_id": "sp", "standard_attr_id": i}
                   for i, c in enumerate(subnet_cidrs)]
        return _catalog(spark, {
            "neutron_subnets": subnets,
            "neutron_subnetpools": [{"id": "sp", "name": "pool", "ip_version": 4,
                                     "default_prefixlen": 26, "min_prefixlen": 24,
                                     "max_prefixlen": 26}],
            "neutron_subnetpoolprefixes": [{"cidr": c, "subnetpool_id": "sp"} for c in prefixes]})
    ok = neutron.subnet_pool_capacity_metrics(
        cloud(["10.1.0.0/26"], ["10.1.0.0/24", "10.2.0.0/24", "bad/24"])).wide()
    assert {r["prefix"] for r in ok.collect()} == {"10.1.0.0/24", "10.2.0.0/24"}
    blank = neutron.subnet_pool_capacity_metrics(
        cloud(["10.1.0.0/26", "10.1.0.64 /26"], ["10.1.0.0/24"])).wide()
    assert blank.count() == 0


def test_project_tree_with_cycle(spark):
    from cloudgauge.plans import reports

    def project(pid, parent):
        return {"id": pid, "name": pid, "domain_id": "d", "parent_id": parent, "is_domain": False,
                "enabled": True}

    # a -> b -> c -> a is a cycle; d hangs below a; e is a root with child f; g is its
    # own parent, which makes it a root.
    projects = [project("a", "c"), project("b", "a"), project("c", "b"), project("d", "a"),
                project("e", "d0"), project("f", "e"), project("g", "g"),
                {"id": "d0", "name": "dom", "domain_id": "<<keystone.domain.root>>",
                 "parent_id": None, "is_domain": True}]
    vcpus = {"a": 1, "b": 2, "c": 4, "d": 8, "e": 16, "f": 32, "g": 64}
    instances = [{"id": i, "uuid": f"u{i}", "project_id": p, "vcpus": v, "deleted": 0}
                 for i, (p, v) in enumerate(vcpus.items())]
    cat = _catalog(spark, {"keystone_project": projects, "nova_instances": instances})
    got = {r["project_id"]: (r["depth"], r["own_vcpus"], r["total_vcpus"], r["total_instances"])
           for r in reports.project_tree_rollup(cat).collect()}
    assert got == {
        "a": (None, 1, 1, 1), "b": (None, 2, 2, 1), "c": (None, 4, 4, 1),
        "d": (None, 8, 8, 1),
        "e": (0, 16, 48, 2), "f": (1, 32, 32, 1), "g": (0, 64, 64, 1)}


def test_project_tree_deep_chain(spark):
    from cloudgauge.plans import reports

    n = 40
    projects = [{"id": f"p{i}", "name": f"p{i}", "domain_id": "d", "is_domain": False,
                 "parent_id": f"p{i - 1}" if i else None} for i in range(n)]
    instances = [{"id": i, "uuid": f"u{i}", "project_id": f"p{i}", "vcpus": 1, "deleted": 0}
                 for i in range(n)]
    cat = _catalog(spark, {"keystone_project": projects, "nova_instances": instances})
    got = {r["project_id"]: (r["depth"], r["total_vcpus"])
           for r in reports.project_tree_rollup(cat).collect()}
    assert got == {f"p{i}": (i, n - i) for i in range(n)}


def test_storage_usage_needs_its_quota_row(spark):
    cat = _catalog(spark, {
        "cinder_quotas": [{"id": 1, "deleted": False, "project_id": "p", "resource": "gigabytes",
                           "hard_limit": 100}],
        "cinder_quota_usages": [
            {"id": 1, "deleted": False, "project_id": "p", "resource": "gigabytes", "in_use": 40},
            {"id": 2, "deleted": False, "project_id": "q", "resource": "gigabytes", "in_use": 70},
            {"id": 3, "deleted": False, "project_id": "p", "resource": "backup_gigabytes",
             "in_use": 9}]})
    got = {(r["metric"], r["tenant_id"]): r["value"] for r in cinder.limit_metrics(cat).wide().collect()}
    # Usage alone adds no tenant and, without a quota row, reports 0.
    assert {t for _, t in got} == {"p"}
    assert got[("limits_volume_used_gb", "p")] == 40
    assert got[("limits_backup_used_gb", "p")] == 0
    assert got[("limits_backup_max_gb", "p")] == 1000


def test_footprint_counts_each_address_of_a_port_once(spark):
    ports = [("p1", "a"), ("p1", "a"), ("p1", "b"), ("p2", "a"), ("p3", None), (None, "c")]
    addresses = [("p1", "10.0.0.1", "s"), ("p1", "10.0.0.1", "s"), ("p1", "10.0.0.1", "t"), ("p1", "x", None), ("p1", None, "x"),
                 ("p2", None, None), ("p2", None, None), ("p3", "10.0.0.2", "s"), (None, "10.0.0.3", "s"), ("p9", "10.0.0.4", "s")]
    cat = _catalog(spark, {
        "nova_instances": [], "cinder_volumes": [], "keystone_project": [],
        "neutron_ports": [{"id": port, "project_id": project} for port, project in ports],
        "neutron_ipallocations": [{"port_id": port, "ip_address": ip, "subnet_id": subnet} for port, ip, subnet in addresses]})
    got = {r["project_id"]: (r["ports"], r["ips"]) for r in reports.tenant_resource_footprint(cat).collect()}
    assert got == {"a": (3, 5), "b": (1, 4), "c": (1, 0)}


def test_floating_ips_are_rebuilt_from_odd_ports(spark):
    ports = [("f1", "a", "n"), ("f1", "a", "n"), ("f1", "b", "n"), ("f2", None, "n"), (None, "a", "n")]
    addresses = [("f1", "10.0.0.2"), ("f1", "10.0.0.1"), ("f1", "10.0.0.1"), ("f2", None), (None, "10.0.0.3"), ("p", "10.0.0.4")]
    cat = _catalog(spark, {
        "neutron_ports": [{"id": i, "project_id": p, "network_id": n, "device_owner": "network:floatingip"} for i, p, n in ports]
                         + [{"id": "p", "project_id": "a", "device_owner": "compute:nova"}],
        "neutron_ipallocations": [{"port_id": port, "ip_address": ip} for port, ip in addresses]})
    rows = neutron.floating_ip_metrics(cat).wide().collect()
    assert sorted((r["id"], r["project_id"], r["floating_ip_address"]) for r in rows if r["metric"] == "floating_ip") == [
        ("", "a", ""), ("f1", "a", "10.0.0.1"), ("f1", "b", "10.0.0.1"), ("f2", "", "")]
    assert {r["metric"]: r["value"] for r in rows if r["metric"] != "floating_ip"} == {
        "floating_ips": 4.0, "floating_ips_associated_not_active": 0.0}
