"""Entry points: one function per job, each ``(spark, dump_dir) -> DataFrame``.

``dump_dir`` is a folder of service table dumps (``<service>_<table>.parquet``).
Each function loads the dumps it needs with their declared schemas and returns the
job's result as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.projects import project_dimension as _project_dimension
from .operators.samples import duplicate_series
from .plans import addressing, cinder, keystone, neutron, nova, reports
from .plans import registry
from . import __version__, streaming
from .session import work_path
from .sources.catalog import Catalog, dump_files, dump_load_report, load_dumps

# Clock of the registered snapshot jobs: reruns on the same dumps give the same rows.
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def _catalog(spark: SparkSession, dump_dir: str) -> Catalog:
    return load_dumps(spark, dump_dir)


def _run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder for one run's output, below the shared checkpoint folder.

    Each run computes its result from the dumps as they are. Pass a folder of your own to
    resume a run.
    """
    return work_path(spark, kind, uuid.uuid4().hex)


def _shared_folder(spark: SparkSession, kind: str, dump_dir: str, *settings: str) -> str:
    """A folder for what the files of ``dump_dir`` give under ``settings``, shared by later runs.

    Its name is a digest of every file's name, size and time, so a changed dump gets a new one.
    """
    manifest = json.dumps([__version__, dump_dir, settings, dump_files(spark, dump_dir)])
    return work_path(spark, kind, hashlib.sha256(manifest.encode()).hexdigest())


def _clock(as_of: str = DEFAULT_AS_OF):
    return F.lit(as_of).cast("timestamp_ntz")


# ---------------------------------------------------------------- loading and health

def service_dump_load(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Load every dump with its declared schema, register it as a view, count its rows."""
    catalog = _catalog(spark, dump_dir)
    catalog.register_views()
    return dump_load_report(catalog)


def service_up(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Per configured service, 1 when every table its health depends on loaded, else 0."""
    return registry.service_up(_catalog(spark, dump_dir))


def project_dimension(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Every non-domain identity project with name, domain and parent: the tenant lookup."""
    return _project_dimension(_catalog(spark, dump_dir)["keystone_project"])


# ---------------------------------------------------------------- snapshot and export


# ---------------------------------------------------------------- identity

def identity_domain_metrics(spark, dump_dir):
    """One info sample per identity domain, and the domain count."""
    return keystone.domain_metrics(_catalog(spark, dump_dir)).wide()


def identity_project_metrics(spark, dump_dir):
    """One info sample per identity project (domain, parent, tags), and the project count."""
    return keystone.project_metrics(_catalog(spark, dump_dir)).wide()


def identity_counts(spark, dump_dir):
    """Counts of identity users, regions and groups."""
    return keystone.identity_counts(_catalog(spark, dump_dir)).wide()


# ---------------------------------------------------------------- compute

def nova_live_instances(spark, dump_dir):
    """Live servers with placement, state and size columns as stored."""
    return nova.live_instances(_catalog(spark, dump_dir))


def nova_live_compute_nodes(spark, dump_dir):
    """Live hypervisors with capacity, usage and allocation ratios as stored."""
    return nova.live_compute_nodes(_catalog(spark, dump_dir))


def nova_server_status(spark, dump_dir):
    """One sample per live server: the code of its resolved status, with identifying labels."""
    return nova.server_status_metrics(_catalog(spark, dump_dir)).wide()


def nova_server_local_gb(spark, dump_dir):
    """Root disk size of each live server."""
    return nova.server_local_gb_metrics(_catalog(spark, dump_dir)).wide()


def nova_server_totals(spark, dump_dir):
    """Fleet totals: live servers and distinct availability zones in use."""
    return nova.server_totals_metrics(_catalog(spark, dump_dir)).wide()


def nova_hypervisor_metrics(spark, dump_dir):
    """Per hypervisor: workload, VMs, used and available vCPUs, memory and disk."""
    return nova.hypervisor_metrics(_catalog(spark, dump_dir)).wide()


def nova_flavor_metrics(spark, dump_dir):
    """One info sample per flavor, the flavor count and the security group placeholder."""
    return nova.flavor_metrics(_catalog(spark, dump_dir)).wide()


def nova_limit_metrics(spark, dump_dir):
    """Per known project: maximum and used instances, memory and vCPUs."""
    return nova.limit_metrics(_catalog(spark, dump_dir)).wide()


def nova_quota_metrics(spark, dump_dir):
    """Per known project: limit, in-use and reserved of the fourteen compute quotas."""
    return nova.quota_metrics(_catalog(spark, dump_dir)).wide()


def nova_agent_metrics(spark, dump_dir):
    """Per live compute service: enabled or not, with host, zone and disable reason."""
    return nova.agent_metrics(_catalog(spark, dump_dir)).wide()


def instance_state_stream_counts(spark: SparkSession, dump_dir: str,
                                 state_dir: str | None = None) -> DataFrame:
    """Live servers per status, counted by a streaming query over the instance dump files.

    The query keeps its progress and sink below ``state_dir``; a rerun with the same folder
    resumes where the last run stopped and only reads files it has not seen. By default
    the folder is new and every file is counted.
    """
    state_dir = state_dir or _run_folder(spark, "cloudgauge-stream-instance-states")
    sink = os.path.join(state_dir, "counts")
    # A glob (rather than the bare path) lets the stream read a dump that is one file
    # as well as one that is a folder of part files.
    source = os.path.join(dump_dir, "nova_instances[.]parquet")
    streaming.run_status_counts(spark, source, sink, os.path.join(state_dir, "checkpoint"))
    return streaming.current_counts(spark, sink)


def nova_zone_capacity(spark, dump_dir):
    """Per zone and hypervisor type: total, used and effective vCPUs, memory and disk."""
    return nova.zone_capacity(_catalog(spark, dump_dir))


def compute_quota_headroom(spark, dump_dir):
    """Per project and compute resource: effective limit, use by live servers, what is left."""
    return nova.compute_quota_headroom(_catalog(spark, dump_dir))


def flavor_usage_by_project(spark, dump_dir):
    """Per project and flavor: live servers and their summed vCPUs and memory."""
    return nova.flavor_usage_by_project(_catalog(spark, dump_dir))


def flavor_size_mismatch(spark, dump_dir):
    """Live servers whose vCPUs, memory or root disk differ from their flavor's."""
    return nova.flavor_size_mismatch(_catalog(spark, dump_dir))


def instances_on_unknown_hosts(spark, dump_dir):
    """Live servers placed on a host with no live hypervisor record."""
    return nova.instances_on_unknown_hosts(_catalog(spark, dump_dir))


def nova_aggregate_list(spark, dump_dir):
    """Host aggregates with identifiers and timestamps."""
    return nova.aggregate_list(_catalog(spark, dump_dir))


def nova_quota_usage_list(spark, dump_dir):
    """Compute quota usage records as stored."""
    return nova.quota_usage_list(_catalog(spark, dump_dir))


# ---------------------------------------------------------------- block storage

def cinder_volume_gb(spark, dump_dir):
    """Size in GB of each live volume, with attachment and identifying labels."""
    return cinder.volume_gb_metrics(_catalog(spark, dump_dir)).wide()


def cinder_volume_status(spark, dump_dir):
    """Status code of each live volume."""
    return cinder.volume_status_metrics(_catalog(spark, dump_dir)).wide()


def cinder_volume_count(spark, dump_dir):
    """Number of live volume rows."""
    return cinder.volume_count_metrics(_catalog(spark, dump_dir)).wide()


def cinder_volume_status_counts(spark, dump_dir):
    """Live volumes per status, zero-filled over the known statuses, unknown ones added."""
    return cinder.volume_status_count_metrics(_catalog(spark, dump_dir)).wide()


def cinder_limit_metrics(spark, dump_dir):
    """Per tenant: maximum and used volume and backup gigabytes."""
    return cinder.limit_metrics(_catalog(spark, dump_dir)).wide()


def cinder_volume_type_quotas(spark, dump_dir):
    """Per tenant and volume type: the gigabyte quota, -1 when none is set."""
    return cinder.volume_type_quota_metrics(_catalog(spark, dump_dir)).wide()


def cinder_all_quotas(spark, dump_dir):
    """Every live block storage quota row with its in-use amount."""
    return cinder.all_quotas(_catalog(spark, dump_dir))


def cinder_quota_limits(spark, dump_dir):
    """Live gigabyte quota rows (total, backup, per type) with their in-use amounts."""
    return cinder.quota_limits(_catalog(spark, dump_dir))


def cinder_snapshot_count(spark, dump_dir):
    """Number of live volume snapshots."""
    return cinder.snapshot_metrics(_catalog(spark, dump_dir)).wide()


def cinder_agent_metrics(spark, dump_dir, as_of: str = DEFAULT_AS_OF):
    """Liveness of each block storage agent from its last heartbeat."""
    return cinder.agent_metrics(_catalog(spark, dump_dir), _clock(as_of)).wide()


def storage_quota_headroom(spark, dump_dir):
    """Per known project: gigabyte quota, recorded and actual use, their drift, over quota."""
    return cinder.storage_quota_headroom(_catalog(spark, dump_dir))


def volume_state_mismatch(spark, dump_dir):
    """Live volumes whose status contradicts their attachment (stuck in-use or available)."""
    return cinder.volume_state_mismatch(_catalog(spark, dump_dir))


def volume_capacity_by_type(spark, dump_dir):
    """Per volume type and zone: live volumes, provisioned GB, attached and bootable."""
    return cinder.volume_capacity_by_type(_catalog(spark, dump_dir))


def orphan_volume_attachments(spark, dump_dir):
    """Live volumes attached to a server that is not a live instance."""
    return cinder.orphan_volume_attachments(_catalog(spark, dump_dir))


# ---------------------------------------------------------------- networking

def ip_range_sizes(spark, dump_dir):
    """Number of addresses in every allocation pool range (0 when invalid)."""
    return neutron.ip_range_sizes(_catalog(spark, dump_dir))


def neutron_ip_used(spark, dump_dir):
    """Per subnet, the number of addresses allocated in it."""
    return neutron.ip_used_metrics(_catalog(spark, dump_dir)).wide()


def neutron_ip_total(spark, dump_dir):
    """Per subnet, the number of addresses its allocation pools offer."""
    return neutron.ip_total_metrics(_catalog(spark, dump_dir)).wide()


def subnet_ip_utilization(spark, dump_dir):
    """Per subnet: pool capacity, allocated, free and fill ratio."""
    return neutron.subnet_ip_utilization(_catalog(spark, dump_dir))


def subnet_cidr_check(spark, dump_dir):
    """Subnets whose CIDR text does not parse."""
    return neutron.subnet_cidr_check(_catalog(spark, dump_dir))


def ip_allocation_conflicts(spark, dump_dir):
    """Addresses allocated more than once in a subnet, with their distinct ports."""
    return neutron.ip_allocation_conflicts(_catalog(spark, dump_dir))


def neutron_subnet_metrics(spark, dump_dir):
    """One info sample per subnet, and the subnet count."""
    return neutron.subnet_metrics(_catalog(spark, dump_dir)).wide()


def neutron_port_metrics(spark, dump_dir):
    """One info sample per port and binding type, with its fixed IPs."""
    return neutron.port_metrics(_catalog(spark, dump_dir)).wide()


def neutron_port_health_counts(spark, dump_dir):
    """Port totals: all, load-balancer ports not active, ports missing an address."""
    return neutron.port_health_metrics(_catalog(spark, dump_dir)).wide()


def orphan_compute_ports(spark, dump_dir):
    """Compute ports whose server is not a live instance, with their address count."""
    return neutron.orphan_compute_ports(_catalog(spark, dump_dir))


def neutron_resource_counts(spark, dump_dir):
    """Per project and network resource kind, how many it owns."""
    return neutron.resource_counts(_catalog(spark, dump_dir))


def neutron_quota_metrics(spark, dump_dir):
    """Per tenant: limit, used and reserved of the nine network quotas."""
    return neutron.quota_metrics(_catalog(spark, dump_dir)).wide()


def neutron_network_metrics(spark, dump_dir):
    """One info sample per network, and the network count."""
    return neutron.network_metrics(_catalog(spark, dump_dir)).wide()


def neutron_router_metrics(spark, dump_dir):
    """One info sample per router, the router count and the count not active."""
    return neutron.router_metrics(_catalog(spark, dump_dir)).wide()


def neutron_floating_ip_metrics(spark, dump_dir):
    """One info sample per floating IP, the count and those associated but not active."""
    return neutron.floating_ip_metrics(_catalog(spark, dump_dir)).wide()


def neutron_security_group_count(spark, dump_dir):
    """Number of security groups."""
    return neutron.security_group_metrics(_catalog(spark, dump_dir)).wide()


def neutron_subnet_pool_capacity(spark, dump_dir):
    """Per pool prefix and prefix length: subnets that fit, are used and are free."""
    return neutron.subnet_pool_capacity_metrics(_catalog(spark, dump_dir)).wide()


def neutron_agent_metrics(spark, dump_dir, as_of: str = DEFAULT_AS_OF):
    """Liveness of each network agent from its last heartbeat."""
    return neutron.agent_metrics(_catalog(spark, dump_dir), _clock(as_of)).wide()


def neutron_l3_agent_metrics(spark, dump_dir, as_of: str = DEFAULT_AS_OF):
    """Per HA router binding, whether its L3 agent is alive."""
    return neutron.l3_agent_metrics(_catalog(spark, dump_dir), _clock(as_of)).wide()


# ---------------------------------------------------------------- images, stacks, bare metal,
# container clusters, file shares, load balancers and placement


# ---------------------------------------------------------------- reports

def tenant_resource_footprint(spark, dump_dir):
    """Per project: live servers, vCPUs, memory, volumes, GB, ports and addresses."""
    return reports.tenant_resource_footprint(_catalog(spark, dump_dir))


def project_tree_rollup(spark, dump_dir):
    """Live server and vCPU counts rolled up the project hierarchy."""
    return reports.project_tree_rollup(_catalog(spark, dump_dir))


def quota_row_conflicts(spark, dump_dir):
    """Projects with several live quota rows for one resource, and which row wins."""
    return reports.quota_row_conflicts(_catalog(spark, dump_dir))


def hypervisor_overcommit(spark, dump_dir):
    """Per live hypervisor: use against effective capacity, and its servers' claims."""
    return reports.hypervisor_overcommit(_catalog(spark, dump_dir))


def stale_quota_rows(spark, dump_dir):
    """Live quota rows of NULL or unknown projects, for clean-up."""
    return reports.stale_quota_rows(_catalog(spark, dump_dir))


def volume_type_usage(spark, dump_dir):
    """Per project and volume type: live volumes and gigabytes against the type's quota."""
    return cinder.volume_type_usage(_catalog(spark, dump_dir))


def public_address_register(spark, dump_dir):
    """Who holds each public address in use: port, project and server."""
    return addressing.public_address_register(_catalog(spark, dump_dir))


def free_address_ranges(spark, dump_dir):
    """Per subnet the ranges of consecutive free addresses."""
    return addressing.free_address_ranges(_catalog(spark, dump_dir))


def abandoned_project_resources(spark, dump_dir):
    """Live resources of unknown or disabled projects, for clean-up."""
    return reports.abandoned_project_resources(_catalog(spark, dump_dir))


def host_failure_impact(spark, dump_dir):
    """Per hypervisor what its failure takes down, and whether its zone can take over."""
    return reports.host_failure_impact(_catalog(spark, dump_dir))
