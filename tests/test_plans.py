"""Physical plans stay in the JVM and never pair rows without keys."""

from __future__ import annotations

import os

import pytest

from cloudgauge import queries as q

# Jobs that only plan (the snapshot, export and streaming jobs write as they run).
PLANNED = [
    "project_dimension", "tenant_resource_footprint", "project_tree_rollup",
    "nova_server_status", "nova_server_local_gb", "nova_server_totals", "nova_hypervisor_metrics",
    "nova_zone_capacity", "nova_flavor_metrics", "nova_limit_metrics", "nova_quota_metrics",
    "compute_quota_headroom", "cinder_volume_gb", "cinder_volume_status", "cinder_volume_count",
    "cinder_volume_status_counts", "cinder_limit_metrics", "cinder_volume_type_quotas",
    "cinder_all_quotas", "orphan_volume_attachments", "identity_domain_metrics",
    "identity_project_metrics", "neutron_port_metrics", "neutron_port_health_counts",
    "neutron_floating_ip_metrics", "neutron_subnet_metrics", "neutron_ip_used", "neutron_ip_total", "neutron_quota_metrics",
    "neutron_resource_counts", "orphan_compute_ports", "ip_allocation_conflicts",
    "flavor_usage_by_project", "instances_on_unknown_hosts", "quota_row_conflicts",
    "nova_live_instances", "nova_live_compute_nodes", "cinder_quota_limits", "ip_range_sizes",
    "subnet_cidr_check", "volume_capacity_by_type", "subnet_ip_utilization",
    "hypervisor_overcommit", "stale_quota_rows", "storage_quota_headroom", "flavor_size_mismatch",
    "volume_state_mismatch",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_is_jvm_side_and_keyed(spark, data_dir, name):
    df = getattr(q, name)(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan
    # The dumps are read through Parquet scans (where pruning and pushdown apply).
    assert "FileScan parquet" in plan


@pytest.mark.parametrize("name", ["neutron_port_metrics", "neutron_port_health_counts", "neutron_ip_used"])
def test_ports_and_addresses_are_grouped_by_hash(spark, data_dir, name):
    df = getattr(q, name)(spark, os.path.join(data_dir, "sf0.01"))
    assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()


def test_footprint_shuffles_no_text_of_ports_and_addresses(spark, data_dir):
    plan = q.tenant_resource_footprint(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not [line for line in shuffled if "port_id" in line or "ip_address" in line], shuffled


def test_floating_ips_read_ports_once(spark, data_dir):
    df = q.neutron_floating_ip_metrics(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = {line.split("FileScan parquet ")[1].split("]")[0] for line in final.splitlines() if "device_owner" in line and "FileScan" in line}
    assert len(scans) == 1, final


def test_live_filter_reaches_scan(spark, data_dir):
    df = q.nova_live_instances(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(deleted), EqualTo(deleted,0)]" in plan
