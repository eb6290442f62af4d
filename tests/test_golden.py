"""Small hand-built clouds with known answers, one per service.

Each case builds the service tables as tiny DataFrames and checks the metric jobs'
rows and values. They cover the services whose tables the sample dumps do not
carry (agents, snapshots, images, stacks, bare metal, clusters, shares, load
balancers, placement, routers, pools).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cloudgauge.plans import cinder, keystone, neutron, nova
from cloudgauge.sources.catalog import Catalog
from cloudgauge.sources.schemas import TABLES

AS_OF = dt.datetime(2027, 1, 1, 12, 0, 0)


def _clock():
    return F.lit("2027-01-01 12:00:00").cast("timestamp_ntz")


def _table(spark, name, rows):
    schema = TABLES[name].schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _catalog(spark, tables):
    frames = {name: _table(spark, name, rows) for name, rows in tables.items()}
    return Catalog(spark, frames, {}, set(frames))


def _values(ms, key):
    """{(metric, key...): value} of a metric set's wide rows."""
    out = {}
    for r in ms.wide().collect():
        d = r.asDict()
        out[tuple([d.get("metric")] + [d.get(k) for k in key])] = d["value"]
    return out


def _volumes_cloud(spark, with_rows=True):
    vols = [
        {"id": "v1", "deleted": False, "project_id": "p1", "size": 40, "status": "in-use",
         "display_name": "db", "volume_type_id": "t-ssd", "bootable": True, "availability_zone": "nova"},
        {"id": "v2", "deleted": False, "project_id": "p1", "size": 100, "status": "available",
         "display_name": "scratch", "volume_type_id": "t-hdd", "bootable": False},
        {"id": "v3", "deleted": True, "project_id": "p1", "size": 5, "status": "deleted",
         "volume_type_id": "t-hdd"},
    ] if with_rows else []
    types = [{"id": "t-ssd", "deleted": False, "name": "SSD"},
             {"id": "t-hdd", "deleted": False, "name": "HDD"}] if with_rows else []
    att = [{"id": "a1", "deleted": False, "volume_id": "v1", "instance_uuid": "s1"}] if with_rows else []
    return _catalog(spark, {"cinder_volumes": vols, "cinder_volume_types": types,
                            "cinder_volume_attachment": att})


def test_storage_agents_and_snapshots(spark):
    cat = _catalog(spark, {
        "cinder_services": [
            {"id": 1, "host": "a", "binary": "cinder-volume", "disabled": False, "deleted": False,
             "updated_at": AS_OF - dt.timedelta(seconds=10), "uuid": "u1"},
            {"id": 2, "host": "b", "binary": "cinder-volume", "disabled": True, "deleted": False,
             "updated_at": AS_OF - dt.timedelta(seconds=20), "uuid": "u2"},
            {"id": 3, "host": "c", "binary": "cinder-backup", "disabled": False, "deleted": False,
             "updated_at": AS_OF - dt.timedelta(minutes=5), "uuid": "u3"}],
        "cinder_snapshots": [{"id": "s1", "deleted": False}, {"id": "s2", "deleted": False},
                             {"id": "s3", "deleted": True}]})
    states = sorted(r["value"] for r in cinder.agent_metrics(cat, _clock()).wide().collect())
    assert states == [0.0, 1.0, 1.0]
    assert cinder.snapshot_metrics(cat).wide().first()["value"] == 2


def test_storage_limits_without_identity(spark):
    quotas = [
        {"id": 1, "deleted": False, "project_id": "p1", "resource": "gigabytes", "hard_limit": 1000},
        {"id": 2, "deleted": False, "project_id": "p1", "resource": "backup_gigabytes", "hard_limit": 500},
        {"id": 3, "deleted": False, "project_id": "p2", "resource": "gigabytes", "hard_limit": 2000}]
    usages = [
        {"id": 1, "deleted": False, "project_id": "p1", "resource": "gigabytes", "in_use": 250},
        {"id": 2, "deleted": False, "project_id": "p1", "resource": "backup_gigabytes", "in_use": 50},
        {"id": 3, "deleted": False, "project_id": "p2", "resource": "gigabytes", "in_use": 100}]
    types = [{"id": "t1", "deleted": False, "name": "standard"},
             {"id": "t2", "deleted": False, "name": "__DEFAULT__"}]
    cat = _catalog(spark, {"cinder_quotas": quotas, "cinder_quota_usages": usages,
                           "cinder_volume_types": types})
    limits = _values(cinder.limit_metrics(cat), ("tenant", "tenant_id"))
    assert limits[("limits_backup_max_gb", "p2", "p2")] == 1000
    assert limits[("limits_backup_used_gb", "p2", "p2")] == 0
    assert limits[("limits_volume_used_gb", "p1", "p1")] == 250
    per_type = cinder.volume_type_quota_metrics(cat).wide().collect()
    assert len(limits) + len(per_type) == 12
    assert {r["value"] for r in per_type} == {-1.0}
    quotas.append({"id": 4, "deleted": False, "project_id": "p1", "resource": "gigabytes_standard",
                   "hard_limit": 300})
    cat = _catalog(spark, {"cinder_quotas": quotas, "cinder_quota_usages": usages,
                           "cinder_volume_types": types})
    changed = [r for r in cinder.volume_type_quota_metrics(cat).wide().collect() if r["value"] != -1]
    assert [(r["tenant_id"], r["volume_type"], r["value"]) for r in changed] == [("p1", "standard", 300.0)]


def test_identity_counts(spark):
    cat = _catalog(spark, {
        "keystone_project": [
            {"id": "d1", "name": "Default", "enabled": True, "domain_id": "<<keystone.domain.root>>",
             "is_domain": True},
            {"id": "d2", "name": "Other", "enabled": True, "domain_id": "<<keystone.domain.root>>",
             "is_domain": True},
            {"id": "<<keystone.domain.root>>", "name": "<<keystone.domain.root>>", "enabled": True,
             "domain_id": "<<keystone.domain.root>>", "is_domain": True},
            {"id": "p1", "name": "one", "enabled": False, "domain_id": "d1", "is_domain": False},
            {"id": "p2", "name": "two", "enabled": True, "domain_id": "d2", "is_domain": False}],
        "keystone_project_tag": [{"project_id": "p2", "name": "b"}, {"project_id": "p2", "name": "a"}],
        "keystone_user": [{"id": "u1", "enabled": True, "domain_id": "d1"},
                          {"id": "u2", "enabled": False, "domain_id": "d1"},
                          {"id": "u3", "enabled": True, "domain_id": "d2"}],
        "keystone_region": [{"id": "r1", "description": ""}, {"id": "r2", "description": ""}],
        "keystone_group": [{"id": "g1", "domain_id": "d1", "name": "admins"}]})
    counts = {r["metric"]: r["value"] for r in keystone.identity_counts(cat).wide().collect()}
    assert counts == {"users": 3, "regions": 2, "groups": 1}
    dom = {r["metric"]: r["value"] for r in keystone.domain_metrics(cat).wide().collect()
           if r["metric"] == "domains"}
    assert dom == {"domains": 2}
    projects = keystone.project_metrics(cat).wide().collect()
    assert [r["value"] for r in projects if r["metric"] == "projects"] == [2]
    tags = {r["id"]: r["tags"] for r in projects if r["metric"] == "project_info"}
    assert tags == {"p1": "", "p2": "a,b"}


def test_port_health(spark):
    cat = _catalog(spark, {
        "neutron_ports": [
            {"id": "p1", "network_id": "n", "mac_address": "m1", "admin_state_up": True,
             "status": "ACTIVE", "device_owner": "compute:nova", "ip_allocation": "immediate"},
            {"id": "p2", "network_id": "n", "mac_address": "m2", "admin_state_up": True,
             "status": "DOWN", "device_owner": "neutron:LOADBALANCERV2", "ip_allocation": "immediate"},
            {"id": "p3", "network_id": "n", "mac_address": "m3", "admin_state_up": True,
             "status": "ACTIVE", "device_owner": "", "ip_allocation": "none"}],
        "neutron_ipallocations": [{"port_id": "p1", "ip_address": "10.0.0.5", "subnet_id": "s",
                                   "network_id": "n"}]})
    got = {r["metric"]: r["value"] for r in neutron.port_health_metrics(cat).wide().collect()}
    assert got == {"ports": 3, "ports_lb_not_active": 1, "ports_no_ips": 1}


def test_l3_agent_binding_without_agent(spark):
    cat = _catalog(spark, {
        "neutron_ha_router_agent_port_bindings": [{"port_id": "p", "router_id": "r",
                                                   "l3_agent_id": "a", "state": None}],
        "neutron_agents": []})
    row = neutron.l3_agent_metrics(cat, _clock()).wide().first()
    assert row["value"] == 0 and row["agent_alive"] == "false" and row["agent_admin_up"] == "false"
    assert row["agent_host"] == "" and row["ha_state"] == ""


def test_subnet_capacity_and_pool(spark):
    cat = _catalog(spark, {
        "neutron_subnets": [{"id": "s1", "name": "a", "network_id": "n", "ip_version": 4,
                             "cidr": "10.0.0.0/24", "standard_attr_id": 1},
                            {"id": "s2", "name": "b", "network_id": "n", "ip_version": 4,
                             "cidr": "10.100.0.0/26", "subnetpool_id": "sp", "standard_attr_id": 2}],
        "neutron_networks": [{"id": "n", "name": "net", "standard_attr_id": 9}],
        "neutron_ipallocationpools": [{"id": "r1", "subnet_id": "s1", "first_ip": "10.0.0.2",
                                       "last_ip": "10.0.0.254"}],
        "neutron_ipallocations": [
            {"port_id": "x", "ip_address": "10.0.0.2", "subnet_id": "s1", "network_id": "n"},
            {"port_id": "y", "ip_address": "10.0.0.3", "subnet_id": "s1", "network_id": "n"}],
        "neutron_subnetpools": [{"id": "sp", "name": "pool", "ip_version": 4, "default_prefixlen": 26,
                                 "min_prefixlen": 24, "max_prefixlen": 26}],
        "neutron_subnetpoolprefixes": [{"cidr": "10.100.0.0/24", "subnetpool_id": "sp"}]})
    total = {r["subnet_name"]: r["value"] for r in neutron.ip_total_metrics(cat).wide().collect()}
    used = {r["subnet_name"]: r["value"] for r in neutron.ip_used_metrics(cat).wide().collect()}
    assert total["a"] == 253 and used["a"] == 2
    cap = {(r["metric"], r["prefix_length"]): r["value"]
           for r in neutron.subnet_pool_capacity_metrics(cat).wide().collect()}
    assert [cap[("subnets_total", L)] for L in ("24", "25", "26")] == [1, 2, 4]
    assert [cap[("subnets_used", L)] for L in ("24", "25", "26")] == [0, 0, 1]
    assert [cap[("subnets_free", L)] for L in ("24", "25", "26")] == [0, 1, 3]


def test_network_quotas_without_identity(spark):
    cat = _catalog(spark, {
        "neutron_quotas": [{"id": "q1", "project_id": "p", "resource": "network", "limit": 200},
                           {"id": "q2", "project_id": "p", "resource": "router", "limit": 20}],
        "neutron_networks": [{"id": "n1", "project_id": "p", "standard_attr_id": 1},
                             {"id": "n2", "project_id": "p", "standard_attr_id": 2}],
        "neutron_routers": [{"id": "r1", "project_id": "p"}]})
    rows = _values(neutron.quota_metrics(cat), ("tenant", "type"))
    assert len(rows) == 27
    assert rows[("quota_network", "p", "limit")] == 200 and rows[("quota_network", "p", "used")] == 2
    assert rows[("quota_router", "p", "limit")] == 20 and rows[("quota_router", "p", "used")] == 1


def test_server_status_pairs(spark):
    pairs = [("building", None, "BUILD", 20.0), ("active", "migrating", "MIGRATING", 14.0),
             ("active", "powering_off", "ACTIVE", 0.0), ("weird_state", None, "WEIRD_STATE", -1.0)]
    cat = _catalog(spark, {"nova_instances": [
        {"id": i, "uuid": f"u{i}", "vm_state": vm, "task_state": task, "deleted": 0}
        for i, (vm, task, _, _) in enumerate(pairs)]})
    got = {r["uuid"]: (r["status"], r["value"])
           for r in nova.server_status_metrics(cat).wide().collect()}
    assert got == {f"u{i}": (s, v) for i, (_, _, s, v) in enumerate(pairs)}


def test_hypervisor_available(spark):
    cat = _catalog(spark, {
        "nova_compute_nodes": [{"id": 1, "host": "h1", "hypervisor_hostname": "h1.example",
                                "hypervisor_type": "QEMU", "hypervisor_version": 1, "vcpus": 16,
                                "vcpus_used": 4, "memory_mb": 32768, "memory_mb_used": 8192,
                                "local_gb": 1000, "local_gb_used": 200, "deleted": 0}],
        "nova_aggregates": [{"id": 1, "name": "az1"}],
        # Aggregate membership names the hypervisor hostname, which is what labels match on.
        "nova_aggregate_hosts": [{"id": 1, "host": "h1.example", "aggregate_id": 1}]})
    got = {r["metric"]: (r["value"], r["aggregates"])
           for r in nova.hypervisor_metrics(cat).wide().collect()}
    assert got["vcpus_available"] == (12.0, "az1")
    assert got["memory_available_bytes"][0] == 24576 * 2 ** 20
    assert got["local_storage_available_bytes"][0] == 800 * 2 ** 30


def test_port_fixed_ips_and_bindings(spark):
    cat = _catalog(spark, {
        "neutron_ports": [
            {"id": "p1", "network_id": "n", "mac_address": "m1", "admin_state_up": True,
             "status": "ACTIVE", "device_owner": "compute:nova"},
            {"id": "p2", "network_id": "n", "mac_address": "m2", "admin_state_up": False,
             "status": "DOWN", "device_owner": ""}],
        "neutron_ipallocations": [
            {"port_id": "p1", "ip_address": "10.0.0.2", "subnet_id": "s", "network_id": "n"},
            {"port_id": "p1", "ip_address": "10.0.0.10", "subnet_id": "s", "network_id": "n"},
            {"port_id": None, "ip_address": "10.0.0.1", "subnet_id": "s", "network_id": "n"}],
        "neutron_ml2_port_bindings": [
            {"port_id": "p1", "host": "h1", "vif_type": "ovs"},
            {"port_id": "p1", "host": "h2", "vif_type": "ovs"},
            {"port_id": "p2", "host": "h1", "vif_type": "unbound"}]})
    rows = {r["uuid"]: (r["binding_vif_type"], r["fixed_ips"], r["admin_state_up"])
            for r in neutron.port_metrics(cat).wide().collect()}
    assert rows == {"p1": ("ovs", "10.0.0.10,10.0.0.10,10.0.0.2,10.0.0.2", "true"),
                    "p2": ("unbound", "", "false")}


def test_network_info_samples(spark):
    cat = _catalog(spark, {
        "neutron_networks": [
            {"id": "n1", "name": "public", "project_id": "admin", "status": "ACTIVE",
             "standard_attr_id": 1},
            {"id": "n2", "name": "private", "project_id": "p", "status": "ACTIVE",
             "standard_attr_id": 2}],
        "neutron_networksegments": [
            {"id": "g1", "network_id": "n1", "network_type": "flat", "physical_network": "ext"},
            {"id": "g2", "network_id": "n2", "network_type": "vxlan", "segmentation_id": 1001},
            {"id": "g3", "network_id": "n2", "network_type": "vxlan", "segmentation_id": 1002}],
        "neutron_externalnetworks": [{"network_id": "n1"}],
        "neutron_networkrbacs": [
            {"id": "r1", "object_id": "n1", "target_project": "*", "action": "access_as_shared"},
            {"id": "r2", "object_id": "n2", "target_project": "p2", "action": "access_as_shared"}],
        "neutron_tags": [{"standard_attr_id": 2, "tag": "b"}, {"standard_attr_id": 2, "tag": "a"}],
        "neutron_subnets": [
            {"id": "s2", "network_id": "n1", "ip_version": 4, "cidr": "192.0.2.0/24",
             "standard_attr_id": 10},
            {"id": "s1", "network_id": "n1", "ip_version": 4, "cidr": "198.51.100.0/24",
             "standard_attr_id": 11}]})
    rows = [r for r in neutron.network_metrics(cat).wide().collect()]
    info = sorted((r["id"], r["is_external"], r["is_shared"], r["provider_network_type"],
                   r["provider_segmentation_id"], r["subnets"], r["tags"], r["value"])
                  for r in rows if r["metric"] == "network")
    # A network with two distinct segments is reported once per segment.
    assert info == [("n1", "true", "true", "flat", "", "s1,s2", "", 0.0),
                    ("n2", "false", "false", "vxlan", "1001", "", "a,b", 0.0),
                    ("n2", "false", "false", "vxlan", "1002", "", "a,b", 0.0)]
    assert [r["value"] for r in rows if r["metric"] == "networks"] == [3]


def test_compute_agents_and_lists(spark):
    seen = dt.datetime(2026, 12, 31, 23, 0, 0)
    cat = _catalog(spark, {
        "nova_services": [
            {"id": 1, "uuid": "a", "host": "c1", "binary": "nova-compute", "topic": "compute",
             "report_count": 1, "disabled": False, "last_seen_up": seen, "deleted": 0},
            {"id": 2, "uuid": "b", "host": "c2", "binary": "nova-compute", "topic": "compute",
             "report_count": 1, "disabled": True, "disabled_reason": "maintenance",
             "last_seen_up": seen, "deleted": 0},
            {"id": 3, "uuid": "c", "host": "ctl", "binary": "nova-scheduler", "topic": "scheduler",
             "report_count": 1, "disabled": False, "last_seen_up": seen, "deleted": 0},
            {"id": 4, "uuid": "d", "host": "old", "binary": "nova-compute", "topic": "compute",
             "report_count": 1, "disabled": False, "last_seen_up": seen, "deleted": 4}],
        "nova_aggregates": [{"id": 1, "uuid": "ag", "name": "fast", "created_at": seen}],
        "nova_quota_usages": [{"id": 1, "project_id": "p", "resource": "cores", "in_use": 4,
                               "reserved": 0}]})
    agents = {r["id"]: (r["adminState"], r["disabledReason"], r["zone"], r["value"])
              for r in nova.agent_metrics(cat).wide().collect()}
    assert agents == {"a": ("enabled", "", "nova", 1.0),
                      "b": ("disabled", "maintenance", "nova", 0.0),
                      "c": ("enabled", "", "internal", 1.0)}
    assert [r["name"] for r in nova.aggregate_list(cat).collect()] == ["fast"]
    assert [(r["resource"], r["in_use"]) for r in nova.quota_usage_list(cat).collect()] == \
        [("cores", 4)]


def test_volume_with_two_attachments_counts_twice(spark):
    cat = _catalog(spark, {
        "cinder_volumes": [{"id": "v1", "deleted": False, "size": 10, "status": "in-use",
                            "volume_type_id": "t"}],
        "cinder_volume_types": [{"id": "t", "deleted": True, "name": "old-type"}],
        "cinder_volume_attachment": [
            {"id": "a1", "deleted": False, "volume_id": "v1", "instance_uuid": "s1"},
            {"id": "a2", "deleted": False, "volume_id": "v1", "instance_uuid": "s2"},
            {"id": "a3", "deleted": True, "volume_id": "v1", "instance_uuid": "s3"}]})
    gb = sorted((r["server_id"], r["volume_type"]) for r in cinder.volume_gb_metrics(cat).wide().collect())
    # Deleted types still name the volume; deleted attachments do not count.
    assert gb == [("s1", "old-type"), ("s2", "old-type")]
    assert cinder.volume_count_metrics(cat).wide().first()["value"] == 2


def test_subnet_info_lists(spark):
    cat = _catalog(spark, {
        "neutron_subnets": [{"id": "s1", "name": None, "network_id": "n", "ip_version": 4,
                             "cidr": "10.0.0.0/24", "gateway_ip": None, "enable_dhcp": True,
                             "standard_attr_id": 5}],
        "neutron_dnsnameservers": [{"address": "9.9.9.9", "subnet_id": "s1"},
                                   {"address": "1.1.1.1", "subnet_id": "s1"}],
        "neutron_tags": [{"standard_attr_id": 5, "tag": "prod"}, {"standard_attr_id": 5, "tag": "edge"}]})
    rows = neutron.subnet_metrics(cat).wide().collect()
    info = [(r["dns_nameservers"], r["tags"], r["name"], r["gateway_ip"], r["enable_dhcp"])
            for r in rows if r["metric"] == "subnet"]
    assert info == [("1.1.1.1,9.9.9.9", "edge,prod", "", "", "true")]
    assert [r["value"] for r in rows if r["metric"] == "subnets"] == [1]
