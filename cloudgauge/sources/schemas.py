"""Declared schemas of the service tables, keyed by ``<service>_<table>``.

Dumps are read with these schemas; nothing is inferred. Names follow the service
databases, with the schema name as prefix because table names such as ``quotas``
recur across services. Each entry also records the subsystem the table belongs to
and its primary key (used to split JDBC reads).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    name: str
    subsystem: str
    ddl: str
    key: tuple[str, ...] = ("id",)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def source_table(self) -> str:
        """Table name inside its own service database."""
        return self.name.split("_", 1)[1] if not self.name.startswith("nova_api_") \
            else self.name[len("nova_api_"):]


_SPECS = [
    # identity
    TableSpec("keystone_project", "identity",
              "id string, name string, description string, enabled boolean, domain_id string, "
              "parent_id string, is_domain boolean, extra string"),
    TableSpec("keystone_project_tag", "identity", "project_id string, name string",
              ("project_id", "name")),
    TableSpec("keystone_user", "identity",
              "id string, enabled boolean, default_project_id string, created_at timestamp_ntz, "
              "last_active_at date, domain_id string"),
    TableSpec("keystone_region", "identity",
              "id string, description string, parent_region_id string"),
    TableSpec("keystone_group", "identity",
              "id string, domain_id string, name string, description string"),
    # compute
    TableSpec("nova_instances", "nova",
              "id bigint, uuid string, display_name string, user_id string, project_id string, "
              "host string, availability_zone string, vm_state string, task_state string, "
              "power_state int, memory_mb int, vcpus int, root_gb int, ephemeral_gb int, "
              "instance_type_id bigint, launched_at timestamp_ntz, terminated_at timestamp_ntz, "
              "created_at timestamp_ntz, updated_at timestamp_ntz, deleted bigint"),
    TableSpec("nova_compute_nodes", "nova",
              "id bigint, uuid string, host string, hypervisor_hostname string, "
              "hypervisor_type string, hypervisor_version bigint, vcpus int, vcpus_used int, "
              "memory_mb int, memory_mb_used int, local_gb int, local_gb_used int, "
              "disk_available_least int, free_ram_mb int, free_disk_gb int, current_workload int, "
              "running_vms int, cpu_allocation_ratio double, ram_allocation_ratio double, "
              "disk_allocation_ratio double, created_at timestamp_ntz, updated_at timestamp_ntz, "
              "deleted bigint"),
    TableSpec("nova_services", "nova",
              "id bigint, uuid string, host string, binary string, topic string, "
              "report_count int, disabled boolean, disabled_reason string, "
              "last_seen_up timestamp_ntz, forced_down boolean, version int, deleted bigint"),
    TableSpec("nova_flavors", "nova",
              "id bigint, flavorid string, name string, vcpus int, memory_mb int, root_gb int, "
              "ephemeral_gb int, swap int, rxtx_factor double, disabled boolean, is_public boolean"),
    TableSpec("nova_quotas", "nova",
              "id bigint, project_id string, resource string, hard_limit int, "
              "created_at timestamp_ntz, updated_at timestamp_ntz"),
    TableSpec("nova_aggregates", "nova",
              "id bigint, uuid string, name string, created_at timestamp_ntz, updated_at timestamp_ntz"),
    TableSpec("nova_aggregate_hosts", "nova", "id bigint, host string, aggregate_id bigint"),
    TableSpec("nova_quota_classes", "nova",
              "id bigint, class_name string, resource string, hard_limit int"),
    TableSpec("nova_quota_usages", "nova",
              "id bigint, project_id string, user_id string, resource string, in_use int, "
              "reserved int, until_refresh int"),
    # block storage
    TableSpec("cinder_volumes", "cinder",
              "id string, deleted boolean, user_id string, project_id string, size int, "
              "availability_zone string, status string, display_name string, volume_type_id string, "
              "bootable boolean, instance_uuid string, created_at timestamp_ntz, "
              "updated_at timestamp_ntz, deleted_at timestamp_ntz"),
    TableSpec("cinder_quotas", "cinder",
              "id bigint, deleted boolean, project_id string, resource string, hard_limit int, "
              "created_at timestamp_ntz, updated_at timestamp_ntz"),
    TableSpec("cinder_quota_usages", "cinder",
              "id bigint, deleted boolean, project_id string, resource string, in_use int, "
              "reserved int, until_refresh int, created_at timestamp_ntz, updated_at timestamp_ntz"),
    TableSpec("cinder_volume_types", "cinder", "id string, deleted boolean, name string"),
    TableSpec("cinder_volume_attachment", "cinder",
              "id string, deleted boolean, volume_id string, instance_uuid string"),
    TableSpec("cinder_snapshots", "cinder", "id string, deleted boolean"),
    TableSpec("cinder_services", "cinder",
              "id bigint, uuid string, host string, binary string, disabled boolean, "
              "availability_zone string, disabled_reason string, updated_at timestamp_ntz, "
              "deleted boolean"),
    # networking
    TableSpec("neutron_subnets", "neutron",
              "id string, name string, network_id string, project_id string, ip_version int, "
              "cidr string, gateway_ip string, enable_dhcp boolean, subnetpool_id string, "
              "standard_attr_id bigint"),
    TableSpec("neutron_ipallocationpools", "neutron",
              "id string, subnet_id string, first_ip string, last_ip string"),
    TableSpec("neutron_ports", "neutron",
              "id string, name string, network_id string, project_id string, mac_address string, "
              "admin_state_up boolean, status string, device_owner string, device_id string, "
              "ip_allocation string, standard_attr_id bigint"),
    TableSpec("neutron_ipallocations", "neutron",
              "port_id string, ip_address string, subnet_id string, network_id string",
              ("ip_address", "subnet_id", "network_id")),
    TableSpec("neutron_networks", "neutron",
              "id string, name string, project_id string, status string, standard_attr_id bigint"),
    TableSpec("neutron_networksegments", "neutron",
              "id string, network_id string, network_type string, physical_network string, "
              "segmentation_id int"),
    TableSpec("neutron_externalnetworks", "neutron", "network_id string", ("network_id",)),
    TableSpec("neutron_routers", "neutron",
              "id string, name string, project_id string, status string, admin_state_up boolean, "
              "gw_port_id string"),
    TableSpec("neutron_subnetpools", "neutron",
              "id string, name string, project_id string, ip_version int, default_prefixlen int, "
              "min_prefixlen int, max_prefixlen int"),
    TableSpec("neutron_subnetpoolprefixes", "neutron", "cidr string, subnetpool_id string",
              ("cidr", "subnetpool_id")),
    TableSpec("neutron_quotas", "neutron",
              "id string, project_id string, resource string, limit int"),
    TableSpec("neutron_floatingips", "neutron",
              "id string, project_id string, floating_ip_address string, floating_network_id string, "
              "fixed_ip_address string, router_id string, status string"),
    TableSpec("neutron_securitygroups", "neutron", "id string, project_id string"),
    TableSpec("neutron_securitygrouprules", "neutron", "id string, project_id string"),
    TableSpec("neutron_networkrbacs", "neutron",
              "id string, object_id string, project_id string, target_project string, action string"),
    TableSpec("neutron_ml2_port_bindings", "neutron", "port_id string, host string, vif_type string",
              ("port_id", "host")),
    TableSpec("neutron_dnsnameservers", "neutron", "address string, subnet_id string",
              ("address", "subnet_id")),
    TableSpec("neutron_tags", "neutron", "standard_attr_id bigint, tag string",
              ("standard_attr_id", "tag")),
    TableSpec("neutron_agents", "neutron",
              "id string, agent_type string, binary string, host string, admin_state_up boolean, "
              "heartbeat_timestamp timestamp_ntz, availability_zone string"),
    TableSpec("neutron_ha_router_agent_port_bindings", "neutron",
              "port_id string, router_id string, l3_agent_id string, state string", ("port_id",)),
    # images, orchestration, bare metal, clusters, shares, load balancers, placement
    TableSpec("glance_images", "glance",
              "id string, name string, size bigint, status string, created_at timestamp_ntz, "
              "updated_at timestamp_ntz, deleted boolean, disk_format string, "
              "container_format string, checksum string, owner string, min_disk int, min_ram int, "
              "protected boolean, virtual_size bigint, visibility string, os_hidden boolean, "
              "os_hash_algo string, os_hash_value string"),
    TableSpec("heat_stack", "heat",
              "id string, name string, action string, status string, tenant string, "
              "deleted_at timestamp_ntz"),
    TableSpec("ironic_nodes", "ironic",
              "id bigint, uuid string, name string, power_state string, provision_state string, "
              "maintenance boolean, console_enabled boolean, resource_class string, retired boolean, "
              "retired_reason string"),
    TableSpec("magnum_cluster", "container_infra",
              "id bigint, uuid string, name string, stack_id string, project_id string, status string"),
    TableSpec("magnum_nodegroup", "container_infra",
              "id bigint, cluster_id string, node_count int, role string"),
    TableSpec("manila_shares", "sharev2",
              "id string, deleted string, project_id string, size int, display_name string, "
              "share_proto string, created_at timestamp_ntz"),
    TableSpec("manila_share_instances", "sharev2",
              "id string, deleted string, share_id string, status string, "
              "availability_zone_id string, share_type_id string"),
    TableSpec("manila_share_types", "sharev2", "id string, deleted string, name string"),
    TableSpec("manila_availability_zones", "sharev2", "id string, deleted string, name string"),
    TableSpec("octavia_load_balancer", "loadbalancer",
              "id string, project_id string, name string, provisioning_status string, "
              "operating_status string, provider string"),
    TableSpec("octavia_vip", "loadbalancer", "load_balancer_id string, ip_address string",
              ("load_balancer_id",)),
    TableSpec("octavia_pool", "loadbalancer",
              "id string, project_id string, name string, protocol string, lb_algorithm string, "
              "operating_status string, load_balancer_id string, provisioning_status string"),
    TableSpec("octavia_amphora", "loadbalancer",
              "id string, compute_id string, status string, load_balancer_id string, "
              "lb_network_ip string, ha_ip string, role string, cert_expiration timestamp_ntz"),
    TableSpec("placement_resource_providers", "placement", "id bigint, name string"),
    TableSpec("placement_resource_classes", "placement", "id bigint, name string"),
    TableSpec("placement_inventories", "placement",
              "id bigint, resource_provider_id bigint, resource_class_id bigint, total int, "
              "reserved int, allocation_ratio double"),
    TableSpec("placement_allocations", "placement",
              "id bigint, resource_provider_id bigint, consumer_id string, "
              "resource_class_id bigint, used int"),
    TableSpec("placement_projects", "placement", "id bigint, external_id string"),
    TableSpec("placement_users", "placement", "id bigint, external_id string"),
    TableSpec("placement_consumers", "placement",
              "id bigint, uuid string, project_id bigint, user_id bigint, generation int, "
              "created_at timestamp_ntz"),
]

TABLES: dict[str, TableSpec] = {spec.name: spec for spec in _SPECS}

# The subsystems, in the order their metric families are reported.
SUBSYSTEMS = ("cinder", "glance", "heat", "ironic", "identity", "container_infra",
              "sharev2", "neutron", "nova", "loadbalancer", "placement")


def tables_of(subsystem: str) -> list[str]:
    """Declared tables of one subsystem, in declaration order."""
    return [spec.name for spec in _SPECS if spec.subsystem == subsystem]
