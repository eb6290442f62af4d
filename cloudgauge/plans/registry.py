"""Which metric jobs each subsystem runs, which tables they need, and service health.

A job runs when every table it needs has loaded; optional tables only enrich it.
A subsystem is healthy (``up`` = 1) when the tables of the views its health rests on
all loaded. A table that loads with no rows is healthy.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.samples import HELP_OVERRIDES, MetricSet
from ..sources.catalog import Catalog
from . import cinder, keystone, neutron, nova


@dataclass(frozen=True)
class MetricJob:
    subsystem: str
    name: str
    run: Callable[[Catalog, Column], MetricSet]
    needs: tuple[str, ...]


def _no_clock(fn: Callable[[Catalog], MetricSet]) -> Callable[[Catalog, Column], MetricSet]:
    return lambda catalog, as_of: fn(catalog)


JOBS: tuple[MetricJob, ...] = (
    MetricJob("cinder", "cinder_agent_metrics", cinder.agent_metrics, ("cinder_services",)),
    MetricJob("cinder", "cinder_volume_gb", _no_clock(cinder.volume_gb_metrics), ("cinder_volumes",)),
    MetricJob("cinder", "cinder_volume_status", _no_clock(cinder.volume_status_metrics),
              ("cinder_volumes",)),
    MetricJob("cinder", "cinder_volume_count", _no_clock(cinder.volume_count_metrics),
              ("cinder_volumes",)),
    MetricJob("cinder", "cinder_volume_status_counts", _no_clock(cinder.volume_status_count_metrics),
              ("cinder_volumes",)),
    MetricJob("cinder", "cinder_snapshot_count", _no_clock(cinder.snapshot_metrics),
              ("cinder_snapshots",)),
    MetricJob("cinder", "cinder_limit_metrics", _no_clock(cinder.limit_metrics),
              ("cinder_quotas", "cinder_quota_usages")),
    MetricJob("cinder", "cinder_volume_type_quotas", _no_clock(cinder.volume_type_quota_metrics),
              ("cinder_quotas", "cinder_quota_usages")),
    MetricJob("identity", "identity_domain_metrics", _no_clock(keystone.domain_metrics),
              ("keystone_project",)),
    MetricJob("identity", "identity_project_metrics", _no_clock(keystone.project_metrics),
              ("keystone_project",)),
    MetricJob("identity", "identity_counts", _no_clock(keystone.identity_counts),
              ("keystone_user", "keystone_region", "keystone_group")),
    MetricJob("neutron", "neutron_agent_metrics", neutron.agent_metrics, ("neutron_agents",)),
    MetricJob("neutron", "neutron_l3_agent_metrics", neutron.l3_agent_metrics,
              ("neutron_ha_router_agent_port_bindings", "neutron_agents")),
    MetricJob("neutron", "neutron_router_metrics", _no_clock(neutron.router_metrics),
              ("neutron_routers", "neutron_ports")),
    MetricJob("neutron", "neutron_floating_ip_metrics", _no_clock(neutron.floating_ip_metrics), ()),
    MetricJob("neutron", "neutron_network_metrics", _no_clock(neutron.network_metrics),
              ("neutron_subnets",)),
    MetricJob("neutron", "neutron_port_metrics", _no_clock(neutron.port_metrics),
              ("neutron_ports", "neutron_ipallocations")),
    MetricJob("neutron", "neutron_port_health_counts", _no_clock(neutron.port_health_metrics),
              ("neutron_ports", "neutron_ipallocations")),
    MetricJob("neutron", "neutron_security_group_count", _no_clock(neutron.security_group_metrics),
              ("neutron_securitygroups",)),
    MetricJob("neutron", "neutron_subnet_metrics", _no_clock(neutron.subnet_metrics),
              ("neutron_subnets",)),
    MetricJob("neutron", "neutron_ip_used", _no_clock(neutron.ip_used_metrics),
              ("neutron_subnets", "neutron_ipallocations")),
    MetricJob("neutron", "neutron_ip_total", _no_clock(neutron.ip_total_metrics),
              ("neutron_subnets", "neutron_ipallocationpools")),
    MetricJob("neutron", "neutron_subnet_pool_capacity",
              _no_clock(neutron.subnet_pool_capacity_metrics),
              ("neutron_subnetpools", "neutron_subnetpoolprefixes", "neutron_subnets")),
    MetricJob("neutron", "neutron_quota_metrics", _no_clock(neutron.quota_metrics),
              ("keystone_project",)),
    MetricJob("nova", "nova_agent_metrics", _no_clock(nova.agent_metrics), ("nova_services",)),
    MetricJob("nova", "nova_flavor_metrics", _no_clock(nova.flavor_metrics), ("nova_flavors",)),
    MetricJob("nova", "nova_server_status", _no_clock(nova.server_status_metrics),
              ("nova_instances",)),
    MetricJob("nova", "nova_server_local_gb", _no_clock(nova.server_local_gb_metrics),
              ("nova_instances",)),
    MetricJob("nova", "nova_server_totals", _no_clock(nova.server_totals_metrics),
              ("nova_instances",)),
    MetricJob("nova", "nova_hypervisor_metrics", _no_clock(nova.hypervisor_metrics),
              ("nova_compute_nodes",)),
    MetricJob("nova", "nova_limit_metrics", _no_clock(nova.limit_metrics), ("keystone_project",)),
    MetricJob("nova", "nova_quota_metrics", _no_clock(nova.quota_metrics), ("keystone_project",)),
)

# Tables whose loading decides each subsystem's ``up``.
HEALTH_TABLES: dict[str, tuple[str, ...]] = {
    "cinder": ("cinder_volumes", "cinder_volume_types", "cinder_volume_attachment"),
    "glance": ("glance_images",),
    "heat": ("heat_stack",),
    "ironic": ("ironic_nodes",),
    "identity": ("keystone_project", "keystone_user", "keystone_region", "keystone_group"),
    "container_infra": ("magnum_cluster", "magnum_nodegroup"),
    "sharev2": ("manila_shares", "manila_share_instances", "manila_share_types",
                "manila_availability_zones"),
    "neutron": ("neutron_routers", "neutron_ports"),
    "nova": ("nova_instances", "nova_services", "nova_compute_nodes", "nova_flavors",
             "nova_quotas"),
    "loadbalancer": ("octavia_load_balancer", "octavia_vip"),
    "placement": ("placement_resource_providers", "placement_inventories",
                  "placement_resource_classes", "placement_allocations"),
}


def service_up_rows(configured: set[str], loaded: set[str]) -> list[tuple[str, int]]:
    """``(service, up)`` for every configured subsystem, in report order."""
    order = list(HEALTH_TABLES)
    return [(svc, int(all(t in loaded for t in HEALTH_TABLES[svc])))
            for svc in order if svc in configured]


def service_up(catalog: Catalog, configured: set[str] | None = None) -> DataFrame:
    """One row per configured subsystem (by default all): 1 when its health tables all loaded, else 0."""
    configured = set(HEALTH_TABLES) if configured is None else configured
    rows = service_up_rows(configured, catalog.loaded())
    return catalog.spark.createDataFrame(rows, "service string, up int")


def runnable_jobs(catalog: Catalog, subsystem: str | None = None) -> list[MetricJob]:
    """The metric jobs (of one subsystem, or all) whose tables all loaded."""
    loaded = catalog.loaded()
    return [j for j in JOBS if (subsystem is None or j.subsystem == subsystem)
            and loaded.issuperset(j.needs)]


def up_metric(catalog: Catalog, subsystem: str, up: int) -> MetricSet:
    """The ``up`` family of a subsystem with the given value."""
    frame = catalog.spark.range(1).select(F.lit(float(up)).alias("value"))
    return MetricSet(subsystem).add("up", frame, help=HELP_OVERRIDES.get((subsystem, "up")))
