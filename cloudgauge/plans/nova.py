"""Compute metrics and reports: servers, hypervisors, flavors, quotas and limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.status import SERVER_STATUSES, status_code
from ..operators.common import bool_text, int_text, latest_per_key, live_int, text
from ..operators.projects import resolve_tenants
from ..operators.samples import MetricSet, constant_family, count_family
from ..sources.catalog import Catalog, MissingTable
from . import keystone, placement

SUBSYSTEM = "nova"

INSTANCE_COLUMNS = ("id", "uuid", "display_name", "user_id", "project_id", "host",
                    "availability_zone", "vm_state", "power_state", "task_state", "memory_mb",
                    "vcpus", "root_gb", "ephemeral_gb", "launched_at", "terminated_at",
                    "instance_type_id", "deleted")

COMPUTE_NODE_COLUMNS = ("id", "uuid", "host", "hypervisor_hostname", "hypervisor_type",
                        "hypervisor_version", "vcpus", "vcpus_used", "memory_mb",
                        "memory_mb_used", "local_gb", "local_gb_used", "disk_available_least",
                        "free_ram_mb", "free_disk_gb", "current_workload", "running_vms",
                        "cpu_allocation_ratio", "ram_allocation_ratio", "disk_allocation_ratio",
                        "deleted")

# Server status from vm_state alone.
SERVER_BASE_STATUS = {
    "active": "ACTIVE", "building": "BUILD", "stopped": "SHUTOFF", "resized": "VERIFY_RESIZE",
    "paused": "PAUSED", "suspended": "SUSPENDED", "rescued": "RESCUE", "error": "ERROR",
    "deleted": "DELETED", "soft-delete": "SOFT_DELETED", "shelved": "SHELVED",
    "shelved_offloaded": "SHELVED_OFFLOADED",
}

# Server status from a (vm_state, task_state) pair, taking precedence over the base map.
SERVER_OVERRIDE_RULES = (
    (("active",), ("shelving", "shelving_image_pending_upload", "shelving_image_uploading",
                   "shelving_offloading"), "SHELVED"),
    (("active", "stopped"), ("rebuilding", "rebuild_block_device_mapping", "rebuild_spawning"),
     "REBUILD"),
    (("active", "stopped"), ("resize_prep", "resize_migrating", "resize_migrated",
                             "resize_finish"), "RESIZE"),
    (("active", "paused"), ("migrating",), "MIGRATING"),
    (("resized",), ("resize_reverting",), "REVERT_RESIZE"),
)

# Built-in compute quota defaults, used when neither a project row nor the default
# quota class sets a resource.
COMPUTE_QUOTA_DEFAULTS = {
    "cores": 20, "fixed_ips": -1, "floating_ips": -1, "injected_file_content_bytes": 10240,
    "injected_file_path_bytes": 255, "injected_files": 5, "instances": 10, "key_pairs": 100,
    "metadata_items": 128, "ram": 51200, "security_group_rules": -1, "security_groups": 10,
    "server_group_members": 10, "server_groups": 10,
}


def _build_live_instances(catalog: Catalog) -> DataFrame:
    """Live servers (``deleted = 0``) with their stored columns."""
    return live_int(catalog["nova_instances"]).select(*INSTANCE_COLUMNS)


def live_instances(catalog: Catalog) -> DataFrame:
    """Shared view of :func:`_build_live_instances`, built once per catalog."""
    return catalog.view("nova_live_instances", _build_live_instances)


def live_compute_nodes(catalog: Catalog) -> DataFrame:
    """Live hypervisors (``deleted = 0``) with capacity and usage as stored."""
    return live_int(catalog["nova_compute_nodes"]).select(*COMPUTE_NODE_COLUMNS)


def server_status(vm_state: Column, task_state: Column) -> Column:
    """Resolved server status: override pair, else base map, else upper-cased vm_state."""
    pairs = []
    for vms, tasks, status in SERVER_OVERRIDE_RULES:
        for vm in vms:
            for task in tasks:
                pairs += [F.struct(F.lit(vm).alias("vm"), F.lit(task).alias("task")),
                          F.lit(status)]
    overrides = F.create_map(*pairs)
    base = F.create_map(*[x for k, v in SERVER_BASE_STATUS.items() for x in (F.lit(k), F.lit(v))])
    key = F.struct(vm_state.alias("vm"), task_state.alias("task"))
    return F.coalesce(F.try_element_at(overrides, key), F.try_element_at(base, vm_state),
                      F.upper(F.coalesce(vm_state, F.lit(""))))


def flavor_ids(catalog: Catalog) -> DataFrame | None:
    """Flavor id to public flavor id, or None without the flavor table."""
    flavors = catalog.get("nova_flavors")
    if flavors is None:
        return None
    # A small table: Spark broadcasts it when its measured size is under the
    # broadcast threshold and falls back to a shuffle join otherwise.
    return flavors.select(F.col("id").alias("__fid"), F.col("flavorid").alias("__flavorid"))


def _build_server_rows(catalog: Catalog) -> DataFrame:
    """Live servers with the public id of their flavor as ``__flavorid``."""
    inst, flavors = live_instances(catalog), flavor_ids(catalog)
    if flavors is None:
        return inst.withColumn("__flavorid", F.lit(None).cast("string"))
    return inst.join(flavors, inst["instance_type_id"] == flavors["__fid"], "left")


def server_rows(catalog: Catalog) -> DataFrame:
    """Shared view of :func:`_build_server_rows`, built once per catalog."""
    return catalog.view("nova_server_rows", _build_server_rows)


def server_status_metrics(catalog: Catalog) -> MetricSet:
    """``server_status`` per live server, value the code of its resolved status."""
    status = server_status(F.col("vm_state"), F.col("task_state"))
    return MetricSet(SUBSYSTEM).add_rows("server_status", server_rows(catalog), {
        "uuid": F.col("uuid"), "id": F.col("uuid"), "name": text("display_name"), "status": status,
        "tenant_id": text("project_id"), "user_id": text("user_id"), "availability_zone": text("availability_zone"),
        "flavor_id": text("__flavorid"),
        "host_id": F.coalesce(F.sha2(F.concat(F.col("project_id"), F.col("host")), 224), F.lit("")),
        "hypervisor_hostname": text("host"), "instance_libvirt": F.format_string("instance-%08x", F.col("id")),
        "address_ipv4": F.lit(""), "address_ipv6": F.lit("")}, status_code(status, SERVER_STATUSES))


def server_local_gb_metrics(catalog: Catalog) -> MetricSet:
    """``server_local_gb`` per live server: its root disk size."""
    return MetricSet(SUBSYSTEM).add_rows("server_local_gb", server_rows(catalog), {
        "id": F.col("uuid"), "name": text("display_name"), "tenant_id": text("project_id")},
        F.coalesce("root_gb", F.lit(0)))


def server_totals_metrics(catalog: Catalog) -> MetricSet:
    """``total_vms`` and ``availability_zones`` (distinct non-empty zones, exact text)."""
    inst = live_instances(catalog)
    # One aggregate over one scan gives both numbers; the distinct count runs as a
    # two-level aggregate, so a zone holding most servers is no hot spot.
    totals = inst.agg(
        F.count(F.lit(1)).cast("double").alias("vms"),
        F.count_distinct(F.when(F.col("availability_zone") != "", F.col("availability_zone")))
        .cast("double").alias("zones"))
    long = totals.select(F.inline(F.array(
        F.struct(F.lit("total_vms").alias("family"), F.col("vms").alias("value")),
        F.struct(F.lit("availability_zones").alias("family"), F.col("zones").alias("value")))))
    return MetricSet(SUBSYSTEM).add_many(long, "family", (), ("total_vms", "availability_zones"))


def aggregate_names_by_host(catalog: Catalog) -> DataFrame | None:
    """Comma-joined, text-sorted aggregate names per host, or None without the tables."""
    hosts, aggs = catalog.get("nova_aggregate_hosts"), catalog.get("nova_aggregates")
    if hosts is None or aggs is None:
        return None
    members = aggregate_members(hosts, aggs)
    return (members.filter(F.col("host") != "")
            .groupBy("host")
            .agg(F.array_join(F.array_sort(F.collect_list(text("aggregate_name"))), ",")
                 .alias("aggregates")))


def aggregate_members(hosts: DataFrame, aggs: DataFrame) -> DataFrame:
    """Hosts with the name and uuid of each aggregate they belong to."""
    a = aggs.select(F.col("id").alias("aggregate_id"), F.col("name").alias("aggregate_name"),
                    F.col("uuid").alias("aggregate_uuid"))
    return hosts.join(a, "aggregate_id", "inner").select(
        "id", "host", "aggregate_id", "aggregate_name", "aggregate_uuid")


HYPERVISOR_FAMILIES = ("current_workload", "free_disk_bytes", "local_storage_available_bytes",
                       "local_storage_used_bytes", "memory_available_bytes", "memory_used_bytes",
                       "running_vms", "vcpus_available", "vcpus_used")


def hypervisor_metrics(catalog: Catalog) -> MetricSet:
    """Nine capacity families per live hypervisor with a non-empty hostname.

    Values are as stored: no allocation ratio and no clamp at 0. Sizes are widened to
    double before scaling to bytes. Aggregates match on the hypervisor hostname.
    """
    nodes = live_compute_nodes(catalog).filter(F.col("hypervisor_hostname") != "")
    by_host = aggregate_names_by_host(catalog)
    if by_host is not None:
        nodes = nodes.join(by_host.withColumnRenamed("host", "__agg_host"),
                           nodes["hypervisor_hostname"] == F.col("__agg_host"), "left")
    else:
        nodes = nodes.withColumn("aggregates", F.lit(None).cast("string"))
    gib, mib = float(1 << 30), float(1 << 20)

    def d(c: str) -> Column:
        return F.col(c).cast("double")

    values = {
        "current_workload": F.coalesce(d("current_workload"), F.lit(0.0)),
        "free_disk_bytes": F.coalesce(d("free_disk_gb"), F.lit(0.0)) * gib,
        "local_storage_available_bytes": (d("local_gb") - d("local_gb_used")) * gib,
        "local_storage_used_bytes": d("local_gb_used") * gib,
        "memory_available_bytes": (d("memory_mb") - d("memory_mb_used")) * mib,
        "memory_used_bytes": d("memory_mb_used") * mib,
        "running_vms": F.coalesce(d("running_vms"), F.lit(0.0)),
        "vcpus_available": d("vcpus") - d("vcpus_used"),
        "vcpus_used": d("vcpus_used"),
    }
    long = nodes.select(
        text("aggregates").alias("aggregates"), F.lit("").alias("availability_zone"),
        F.col("hypervisor_hostname").alias("hostname"),
        F.inline(F.array(*[F.struct(F.lit(k).alias("family"), v.alias("value"))
                           for k, v in values.items()])))
    labels = ("aggregates", "availability_zone", "hostname")
    return MetricSet(SUBSYSTEM, columns=labels).add_many(long, "family", labels, HYPERVISOR_FAMILIES)


def flavor_metrics(catalog: Catalog) -> MetricSet:
    """``flavor`` info per flavor, the ``flavors`` count and ``security_groups`` = 1."""
    flavors = flavor_list(catalog)
    info = flavors.select(
        F.col("flavorid").alias("id"), text("name").alias("name"),
        int_text("vcpus").alias("vcpus"), int_text("memory_mb").alias("ram"),
        int_text("root_gb").alias("disk"), bool_text("is_public").alias("is_public"),
        F.lit(1.0).alias("value"))
    labels = ("id", "name", "vcpus", "ram", "disk", "is_public")
    return (MetricSet(SUBSYSTEM, columns=labels)
            .add("flavor", info, labels)
            .add("flavors", count_family(flavors))
            .add("security_groups", constant_family(flavors, 1.0)))


def agent_metrics(catalog: Catalog) -> MetricSet:
    """``agent_state`` per live compute service record: 1 when enabled, 0 when disabled."""
    svc = live_int(catalog["nova_services"]).filter(
        F.col("last_seen_up").isNotNull() & F.col("topic").isNotNull())
    disabled = F.coalesce(F.col("disabled"), F.lit(False))
    frame = svc.select(
        F.when(disabled, F.lit("disabled")).otherwise(F.lit("enabled")).alias("adminState"),
        F.when(disabled, text("disabled_reason")).otherwise(F.lit("")).alias("disabledReason"),
        text("host").alias("hostname"), text("uuid").alias("id"),
        text("binary").alias("service"),
        F.when(F.col("binary") == "nova-compute", F.lit("nova")).otherwise(F.lit("internal"))
        .alias("zone"),
        F.when(disabled, F.lit(0.0)).otherwise(F.lit(1.0)).alias("value"))
    labels = ("adminState", "disabledReason", "hostname", "id", "service", "zone")
    return MetricSet(SUBSYSTEM, columns=labels).add("agent_state", frame, labels)


# ---------------------------------------------------------------- quota grid

def quota_overrides(quotas: DataFrame, resources: tuple[str, ...]) -> DataFrame:
    """One row per project with one column per resource: the winning row's limit.

    The row with the largest id wins; a NULL limit reads as 0. A resource without a row
    is NULL, so the defaults apply later.
    """
    latest = latest_per_key(quotas.filter(F.col("resource").isin(*resources)),
                            ["project_id", "resource"], "id", ["hard_limit"])
    filled = latest.withColumn("limit", F.coalesce("hard_limit", F.lit(0)).cast("bigint"))
    return filled.groupBy("project_id").agg(*[
        F.max(F.when(F.col("resource") == r, F.col("limit"))).alias(f"q_{r}") for r in resources])


def class_default(catalog: Catalog, resource: str) -> Column:
    """Limit of the default quota class for a resource, or the built-in default.

    The class table is reduced to one value per resource and read as a scalar
    subquery, so no join is needed.
    """
    builtin = F.lit(COMPUTE_QUOTA_DEFAULTS[resource]).cast("bigint")
    classes = catalog.get("nova_quota_classes")
    if classes is None:
        return builtin
    row = (classes.filter((F.col("class_name") == "default") & (F.col("resource") == resource))
           .agg(F.max_by(F.coalesce("hard_limit", F.lit(0)), F.col("id")).cast("bigint")))
    return F.coalesce(row.scalar(), builtin)


def placement_usage(catalog: Catalog) -> DataFrame | None:
    """Per project external id: allocated VCPU, MEMORY_MB and distinct consumers.

    None without allocations, or where nothing tells whose they are.
    """
    if not catalog.has(*placement.ALLOCATION_TABLES) or not (
            catalog.has(*placement.CONSUMER_TABLES) or catalog.has("nova_instances")):
        return None
    usage = placement.project_usage(catalog)
    per = usage.groupBy("project_id").agg(
        F.sum(F.when(F.col("resource_type") == "VCPU", F.col("used"))).alias("u_vcpus"),
        F.sum(F.when(F.col("resource_type") == "MEMORY_MB", F.col("used"))).alias("u_memory"))
    consumers = placement.project_consumers(catalog)
    return per.join(consumers, "project_id", "full").select(
        "project_id", "u_vcpus", "u_memory", F.col("instance_count").alias("u_instances"))


def quota_grid(catalog: Catalog) -> DataFrame:
    """Per known project: tenant, domain, effective limit and usage of every resource.

    Built once per catalog: the limit and the quota families share it.
    """
    return catalog.view("nova_quota_grid", _build_quota_grid)


def _build_quota_grid(catalog: Catalog) -> DataFrame:
    dim = keystone.dimension(catalog)
    if dim is None:
        raise MissingTable("keystone_project")
    tenants = dim.select(F.col("id").alias("tenant_id"))
    resources = tuple(COMPUTE_QUOTA_DEFAULTS)
    quotas = catalog.get("nova_quotas")
    grid = tenants
    if quotas is not None:
        over = quota_overrides(quotas, resources)
        grid = grid.join(over, grid["tenant_id"] == over["project_id"], "left").drop("project_id")
    else:
        for r in resources:
            grid = grid.withColumn(f"q_{r}", F.lit(None).cast("bigint"))
    usage = placement_usage(catalog)
    if usage is not None:
        grid = grid.join(usage, grid["tenant_id"] == usage["project_id"], "left").drop("project_id")
    else:
        for c in ("u_vcpus", "u_memory", "u_instances"):
            grid = grid.withColumn(c, F.lit(None).cast("bigint"))
    for r in resources:
        grid = grid.withColumn(f"q_{r}", F.coalesce(F.col(f"q_{r}"), class_default(catalog, r)))
    grid = resolve_tenants(grid, "tenant_id", dim)
    return grid


def limit_metrics(catalog: Catalog) -> MetricSet:
    """Six ``limits_*`` families per known project: max and used instances, memory, vCPUs."""
    grid = quota_grid(catalog)

    def used(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    values = {
        "limits_instances_max": F.col("q_instances").cast("double"),
        "limits_instances_used": used("u_instances"),
        "limits_memory_max": F.col("q_ram").cast("double"),
        "limits_memory_used": used("u_memory"),
        "limits_vcpus_max": F.col("q_cores").cast("double"),
        "limits_vcpus_used": used("u_vcpus"),
    }
    long = grid.select("domain_id", "tenant", "tenant_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("family"), v.alias("value")) for k, v in values.items()])))
    labels = ("domain_id", "tenant", "tenant_id")
    return MetricSet(SUBSYSTEM, columns=labels).add_many(long, "family", labels, tuple(values))


def quota_metrics(catalog: Catalog) -> MetricSet:
    """``quota_<resource>`` for the fourteen resources: limit, in_use and reserved (0)."""
    grid = quota_grid(catalog)
    in_use = {"cores": "u_vcpus", "ram": "u_memory", "instances": "u_instances"}
    structs = []
    for r in COMPUTE_QUOTA_DEFAULTS:
        used = F.coalesce(F.col(in_use[r]), F.lit(0)).cast("double") if r in in_use else F.lit(0.0)
        for kind, value in (("limit", F.col(f"q_{r}").cast("double")), ("in_use", used),
                            ("reserved", F.lit(0.0))):
            structs.append(F.struct(F.lit(f"quota_{r}").alias("family"),
                                    F.lit(kind).alias("type"), value.alias("value")))
    long = grid.select("domain_id", "tenant", F.inline(F.array(*structs)))
    labels = ("domain_id", "tenant", "type")
    names = tuple(f"quota_{r}" for r in COMPUTE_QUOTA_DEFAULTS)
    return MetricSet(SUBSYSTEM, columns=labels).add_many(long, "family", labels, names)


# ---------------------------------------------------------------- reports

HEADROOM_RESOURCES = ("instances", "cores", "ram")


def compute_limits(catalog: Catalog) -> DataFrame:
    """Per known project its limits ``q_instances, q_cores, q_ram``: its own or the default."""
    grid = keystone.dimension(catalog).select(F.col("id").alias("project_id"))
    default = {r: F.lit(COMPUTE_QUOTA_DEFAULTS[r]).cast("bigint") for r in HEADROOM_RESOURCES}
    quotas = catalog.get("nova_quotas")
    if quotas is None:
        return grid.select("project_id", *(default[r].alias(f"q_{r}") for r in HEADROOM_RESOURCES))
    own = quota_overrides(quotas, HEADROOM_RESOURCES)
    return grid.join(own, "project_id", "left").select(
        "project_id", *(F.coalesce(f"q_{r}", default[r]).alias(f"q_{r}") for r in HEADROOM_RESOURCES))


def compute_quota_headroom(catalog: Catalog) -> DataFrame:
    """Per known project and resource (instances, cores, ram): limit, use, what is left.

    Use is computed from live servers: aggregated per project first (a partial
    aggregate, so a project holding a large share of servers is no hot spot), then
    joined to the project list.
    """
    grid = compute_limits(catalog)
    use = (live_int(catalog["nova_instances"]).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("u_instances"),
        F.sum(F.coalesce("vcpus", F.lit(0))).alias("u_cores"),
        F.sum(F.coalesce("memory_mb", F.lit(0))).alias("u_ram")))
    grid = grid.join(use, "project_id", "left")
    rows = F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"),
                 F.col(f"q_{r}").alias("quota_limit"),
                 F.coalesce(F.col(f"u_{r}"), F.lit(0)).cast("bigint").alias("used"))
        for r in HEADROOM_RESOURCES]))
    out = grid.select("project_id", rows)
    unlimited = F.col("quota_limit") == -1
    return out.select(
        "project_id", "resource", "quota_limit", "used",
        F.when(unlimited, F.lit(None).cast("bigint"))
        .otherwise(F.col("quota_limit") - F.col("used")).alias("remaining"),
        (~unlimited & (F.col("used") > F.col("quota_limit"))).alias("over"))


def flavor_usage_by_project(catalog: Catalog) -> DataFrame:
    """Per project and flavor id: live servers and their summed vCPUs and memory."""
    per = (live_int(catalog["nova_instances"]).groupBy("project_id", "instance_type_id").agg(
        F.count(F.lit(1)).alias("instances"),
        F.sum(F.coalesce("vcpus", F.lit(0))).cast("bigint").alias("vcpus"),
        F.sum(F.coalesce("memory_mb", F.lit(0))).cast("bigint").alias("memory_mb")))
    # Spark broadcasts the flavor list when its measured size allows, else shuffles.
    flavors = catalog["nova_flavors"].select(
        F.col("id").alias("__fid"), F.col("name").alias("flavor_name"))
    out = per.join(flavors, per["instance_type_id"] == flavors["__fid"], "left")
    return out.select("project_id", "instance_type_id", "flavor_name", "instances", "vcpus",
                      "memory_mb")


def instances_on_unknown_hosts(catalog: Catalog) -> DataFrame:
    """Live servers whose host matches no live hypervisor's host (exact text)."""
    inst = live_int(catalog["nova_instances"]).filter(
        F.col("host").isNotNull() & (F.col("host") != ""))
    hosts = live_int(catalog["nova_compute_nodes"]).select("host").filter(
        F.col("host").isNotNull()).distinct()
    return inst.join(hosts, "host", "left_anti").select("uuid", "project_id", "host", "vm_state")


def zoned_nodes(catalog: Catalog) -> DataFrame:
    """Live hypervisors with their ``zone``, empty if unknown.

    A hypervisor's zone is the most frequent zone among live servers on its host (ties
    to the smallest text), found by counting (host, zone) pairs with a partial
    aggregate and picking the top pair per host with ``min_by`` over a sortable key.
    """
    inst = live_int(catalog["nova_instances"]).filter(
        F.col("host").isNotNull() & F.col("availability_zone").isNotNull())
    pairs = inst.groupBy("host", "availability_zone").agg(F.count(F.lit(1)).alias("n"))
    # Smallest (-count, zone) is the most frequent zone, ties to the smallest text.
    top = pairs.groupBy("host").agg(F.min_by(
        "availability_zone", F.struct(F.negative("n"), F.col("availability_zone"))).alias("zone"))
    nodes = live_int(catalog["nova_compute_nodes"])
    return nodes.join(top, "host", "left").withColumn("zone", F.coalesce("zone", F.lit("")))


def zone_capacity(catalog: Catalog) -> DataFrame:
    """Per availability zone and hypervisor type: capacity and use of live hypervisors."""
    nodes = zoned_nodes(catalog)

    def s(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return nodes.groupBy("zone", "hypervisor_type").agg(
        F.count(F.lit(1)).alias("nodes"),
        s("vcpus"), s("vcpus_used"), s("memory_mb"), s("memory_mb_used"), s("local_gb"),
        s("local_gb_used"),
        F.sum(F.coalesce(F.col("vcpus"), F.lit(0)).cast("double")
              * F.coalesce("cpu_allocation_ratio", F.lit(1.0))).alias("vcpus_effective"),
        F.sum(F.coalesce(F.col("memory_mb"), F.lit(0)).cast("double")
              * F.coalesce("ram_allocation_ratio", F.lit(1.0))).alias("memory_mb_effective"))


def aggregate_list(catalog: Catalog) -> DataFrame:
    """Host aggregates with identifiers and timestamps."""
    return catalog["nova_aggregates"].select("id", "uuid", "name", "created_at", "updated_at")


def quota_usage_list(catalog: Catalog) -> DataFrame:
    """Compute quota usage records as stored."""
    return catalog["nova_quota_usages"].select(
        "id", "project_id", "resource", "in_use", "reserved", "until_refresh", "user_id")


def flavor_list(catalog: Catalog) -> DataFrame:
    """Every flavor with its sizes and flags, disabled ones included."""
    return catalog["nova_flavors"].select(
        "id", "flavorid", "name", "vcpus", "memory_mb", "root_gb", "ephemeral_gb", "swap",
        "rxtx_factor", "disabled", "is_public")


def flavor_size_mismatch(catalog: Catalog) -> DataFrame:
    """Live servers whose recorded vCPUs, memory or root disk differ from their flavor.

    A server copies its sizes from its flavor when it is built or resized; a
    difference points to an edited flavor or an interrupted resize. Servers whose
    flavor id matches no flavor are listed with ``flavor_found`` false. Sizes compare
    with NULL equal to NULL. The flavor list is small and joined by id, so Spark
    broadcasts it when its measured size allows.
    """
    inst = live_instances(catalog).select(
        "uuid", "project_id", "instance_type_id", "vcpus", "memory_mb", "root_gb")
    flavors = catalog["nova_flavors"].select(
        F.col("id").alias("__fid"), F.col("name").alias("flavor_name"),
        F.col("vcpus").alias("flavor_vcpus"), F.col("memory_mb").alias("flavor_memory_mb"),
        F.col("root_gb").alias("flavor_root_gb"))
    j = inst.join(flavors, inst["instance_type_id"] == flavors["__fid"], "left")
    found = F.col("__fid").isNotNull()
    differs = (~F.col("vcpus").eqNullSafe(F.col("flavor_vcpus"))
               | ~F.col("memory_mb").eqNullSafe(F.col("flavor_memory_mb"))
               | ~F.col("root_gb").eqNullSafe(F.col("flavor_root_gb")))
    return j.filter(~found | differs).select(
        "uuid", "project_id", "instance_type_id", "flavor_name", found.alias("flavor_found"),
        "vcpus", "flavor_vcpus", "memory_mb", "flavor_memory_mb", "root_gb", "flavor_root_gb")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the compute reports return, over the dump tables
# registered as views under their own names. Tests run them in DuckDB.

LIVE_INSTANCES_SQL = """
SELECT id, uuid, display_name, user_id, project_id, host, availability_zone, vm_state,
       power_state, task_state, memory_mb, vcpus, root_gb, ephemeral_gb, launched_at,
       terminated_at, instance_type_id, deleted
FROM nova_instances WHERE deleted = 0
"""

LIVE_COMPUTE_NODES_SQL = """
SELECT id, uuid, host, hypervisor_hostname, hypervisor_type, hypervisor_version, vcpus,
       vcpus_used, memory_mb, memory_mb_used, local_gb, local_gb_used, disk_available_least,
       free_ram_mb, free_disk_gb, current_workload, running_vms, cpu_allocation_ratio,
       ram_allocation_ratio, disk_allocation_ratio, deleted
FROM nova_compute_nodes WHERE deleted = 0
"""

SERVER_LOCAL_GB_SQL = """
SELECT uuid AS id, coalesce(display_name, '') AS name, coalesce(project_id, '') AS tenant_id,
       CAST(coalesce(root_gb, 0) AS DOUBLE) AS value
FROM nova_instances WHERE deleted = 0
"""

SERVER_TOTALS_SQL = """
SELECT 'total_vms' AS metric, CAST(count(*) AS DOUBLE) AS value
FROM nova_instances WHERE deleted = 0
UNION ALL
SELECT 'availability_zones',
       CAST(count(DISTINCT availability_zone) FILTER (WHERE availability_zone <> '') AS DOUBLE)
FROM nova_instances WHERE deleted = 0
"""

FLAVOR_METRICS_SQL = """
SELECT 'flavor' AS metric, flavorid AS id, name, CAST(vcpus AS VARCHAR) AS vcpus,
       CAST(memory_mb AS VARCHAR) AS ram, CAST(coalesce(root_gb, 0) AS VARCHAR) AS disk,
       CASE WHEN coalesce(is_public, false) THEN 'true' ELSE 'false' END AS is_public,
       1.0 AS value
FROM nova_flavors
UNION ALL
SELECT 'flavors', '', '', '', '', '', '', CAST(count(*) AS DOUBLE) FROM nova_flavors
UNION ALL
SELECT 'security_groups', '', '', '', '', '', '', 1.0
"""

FLAVOR_USAGE_BY_PROJECT_SQL = """
SELECT i.project_id, i.instance_type_id, f.name AS flavor_name, count(*) AS instances,
       CAST(sum(coalesce(i.vcpus, 0)) AS BIGINT) AS vcpus,
       CAST(sum(coalesce(i.memory_mb, 0)) AS BIGINT) AS memory_mb
FROM nova_instances i LEFT JOIN nova_flavors f ON f.id = i.instance_type_id
WHERE i.deleted = 0
GROUP BY i.project_id, i.instance_type_id, f.name
"""

INSTANCES_ON_UNKNOWN_HOSTS_SQL = """
SELECT i.uuid, i.project_id, i.host, i.vm_state
FROM nova_instances i
WHERE i.deleted = 0 AND i.host IS NOT NULL AND i.host <> ''
  AND NOT EXISTS (SELECT 1 FROM nova_compute_nodes n WHERE n.deleted = 0 AND n.host = i.host)
"""

COMPUTE_QUOTA_HEADROOM_SQL = """
WITH p AS (SELECT id FROM keystone_project WHERE is_domain = false),
res(resource, dflt) AS (VALUES ('instances', 10), ('cores', 20), ('ram', 51200)),
q AS (SELECT project_id, resource, hard_limit FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, resource ORDER BY id DESC) AS rn
        FROM nova_quotas) WHERE rn = 1),
u AS (SELECT project_id, count(*) AS instances, sum(coalesce(vcpus, 0)) AS cores,
             sum(coalesce(memory_mb, 0)) AS ram
      FROM nova_instances WHERE deleted = 0 GROUP BY project_id),
g AS (
  SELECT p.id AS project_id, r.resource,
         CAST(CASE WHEN q.project_id IS NULL THEN r.dflt ELSE coalesce(q.hard_limit, 0) END
              AS BIGINT) AS quota_limit,
         CAST(coalesce(CASE r.resource WHEN 'instances' THEN u.instances
                                       WHEN 'cores' THEN u.cores ELSE u.ram END, 0)
              AS BIGINT) AS used
  FROM p CROSS JOIN res r
  LEFT JOIN q ON q.project_id = p.id AND q.resource = r.resource
  LEFT JOIN u ON u.project_id = p.id)
SELECT project_id, resource, quota_limit, used,
       CASE WHEN quota_limit = -1 THEN NULL ELSE quota_limit - used END AS remaining,
       quota_limit <> -1 AND used > quota_limit AS over
FROM g
"""

ZONE_CAPACITY_SQL = """
WITH zones AS (
  SELECT host, availability_zone AS zone FROM (
    SELECT host, availability_zone,
           row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, availability_zone) AS rn
    FROM nova_instances
    WHERE deleted = 0 AND availability_zone IS NOT NULL
    GROUP BY host, availability_zone) WHERE rn = 1),
n AS (SELECT * FROM nova_compute_nodes WHERE deleted = 0)
SELECT coalesce(z.zone, '') AS zone, n.hypervisor_type, count(*) AS nodes,
       CAST(sum(coalesce(n.vcpus, 0)) AS BIGINT) AS vcpus,
       CAST(sum(coalesce(n.vcpus_used, 0)) AS BIGINT) AS vcpus_used,
       CAST(sum(coalesce(n.memory_mb, 0)) AS BIGINT) AS memory_mb,
       CAST(sum(coalesce(n.memory_mb_used, 0)) AS BIGINT) AS memory_mb_used,
       CAST(sum(coalesce(n.local_gb, 0)) AS BIGINT) AS local_gb,
       CAST(sum(coalesce(n.local_gb_used, 0)) AS BIGINT) AS local_gb_used,
       sum(coalesce(n.vcpus, 0) * coalesce(n.cpu_allocation_ratio, 1.0)) AS vcpus_effective,
       sum(coalesce(n.memory_mb, 0) * coalesce(n.ram_allocation_ratio, 1.0)) AS memory_mb_effective
FROM n LEFT JOIN zones z ON z.host = n.host
GROUP BY 1, 2
"""

SERVER_STATE_COUNTS_SQL = """
WITH s AS (
  SELECT CASE
    WHEN vm_state = 'active' AND task_state IN ('shelving', 'shelving_image_pending_upload',
         'shelving_image_uploading', 'shelving_offloading') THEN 'SHELVED'
    WHEN vm_state IN ('active', 'stopped') AND task_state IN ('rebuilding',
         'rebuild_block_device_mapping', 'rebuild_spawning') THEN 'REBUILD'
    WHEN vm_state IN ('active', 'stopped') AND task_state IN ('resize_prep',
         'resize_migrating', 'resize_migrated', 'resize_finish') THEN 'RESIZE'
    WHEN vm_state IN ('active', 'paused') AND task_state = 'migrating' THEN 'MIGRATING'
    WHEN vm_state = 'resized' AND task_state = 'resize_reverting' THEN 'REVERT_RESIZE'
    WHEN vm_state = 'active' THEN 'ACTIVE'
    WHEN vm_state = 'building' THEN 'BUILD'
    WHEN vm_state = 'stopped' THEN 'SHUTOFF'
    WHEN vm_state = 'resized' THEN 'VERIFY_RESIZE'
    WHEN vm_state = 'paused' THEN 'PAUSED'
    WHEN vm_state = 'suspended' THEN 'SUSPENDED'
    WHEN vm_state = 'rescued' THEN 'RESCUE'
    WHEN vm_state = 'error' THEN 'ERROR'
    WHEN vm_state = 'deleted' THEN 'DELETED'
    WHEN vm_state = 'soft-delete' THEN 'SOFT_DELETED'
    WHEN vm_state = 'shelved' THEN 'SHELVED'
    WHEN vm_state = 'shelved_offloaded' THEN 'SHELVED_OFFLOADED'
    ELSE upper(coalesce(vm_state, '')) END AS status
  FROM nova_instances WHERE deleted = 0)
SELECT status, count(*) AS instances FROM s GROUP BY status
"""

# The compute quota grid without placement or quota classes: overrides (largest id,
# NULL as 0) over the built-in defaults, usage 0.
QUOTA_METRICS_SQL = """
WITH p AS (SELECT id, name, domain_id FROM keystone_project WHERE is_domain = false),
d(resource, dflt) AS (VALUES ('cores', 20), ('fixed_ips', -1), ('floating_ips', -1),
  ('injected_file_content_bytes', 10240), ('injected_file_path_bytes', 255),
  ('injected_files', 5), ('instances', 10), ('key_pairs', 100), ('metadata_items', 128),
  ('ram', 51200), ('security_group_rules', -1), ('security_groups', 10),
  ('server_group_members', 10), ('server_groups', 10)),
t(type) AS (VALUES ('limit'), ('in_use'), ('reserved')),
q AS (SELECT project_id, resource, coalesce(hard_limit, 0) AS lim FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, resource ORDER BY id DESC) AS rn
        FROM nova_quotas) WHERE rn = 1),
u AS (SELECT i.project_id, count(DISTINCT i.uuid) AS instances,
             coalesce(sum(used) FILTER (c.name = 'VCPU'), 0) AS cores, coalesce(sum(used) FILTER (c.name = 'MEMORY_MB'), 0) AS ram
      FROM placement_allocations a JOIN placement_resource_classes c ON c.id = a.resource_class_id
      JOIN (SELECT DISTINCT uuid, project_id FROM nova_instances WHERE deleted = 0) i ON i.uuid = a.consumer_id
      GROUP BY i.project_id)
SELECT 'quota_' || d.resource AS metric, p.domain_id, p.name AS tenant, t.type,
       CAST(CASE WHEN t.type = 'limit' THEN coalesce(q.lim, d.dflt) WHEN t.type = 'reserved' THEN 0
                 ELSE coalesce(CASE d.resource WHEN 'instances' THEN instances WHEN 'cores' THEN cores
                                               WHEN 'ram' THEN ram END, 0) END AS DOUBLE) AS value
FROM p CROSS JOIN d CROSS JOIN t
LEFT JOIN q ON q.project_id = p.id AND q.resource = d.resource LEFT JOIN u ON u.project_id = p.id
"""

LIMIT_METRICS_SQL = """
WITH p AS (SELECT id, name, domain_id FROM keystone_project WHERE is_domain = false),
f(metric, resource, dflt, is_max) AS (VALUES
  ('limits_instances_max', 'instances', 10, true), ('limits_instances_used', 'instances', 0, false),
  ('limits_memory_max', 'ram', 51200, true), ('limits_memory_used', 'ram', 0, false),
  ('limits_vcpus_max', 'cores', 20, true), ('limits_vcpus_used', 'cores', 0, false)),
q AS (SELECT project_id, resource, coalesce(hard_limit, 0) AS lim FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, resource ORDER BY id DESC) AS rn
        FROM nova_quotas) WHERE rn = 1),
u AS (SELECT i.project_id, count(DISTINCT i.uuid) AS instances,
             coalesce(sum(used) FILTER (c.name = 'VCPU'), 0) AS cores, coalesce(sum(used) FILTER (c.name = 'MEMORY_MB'), 0) AS ram
      FROM placement_allocations a JOIN placement_resource_classes c ON c.id = a.resource_class_id
      JOIN (SELECT DISTINCT uuid, project_id FROM nova_instances WHERE deleted = 0) i ON i.uuid = a.consumer_id
      GROUP BY i.project_id)
SELECT f.metric, p.domain_id, p.name AS tenant, p.id AS tenant_id,
       CAST(CASE WHEN f.is_max THEN coalesce(q.lim, f.dflt)
                 ELSE coalesce(CASE f.resource WHEN 'instances' THEN instances WHEN 'cores' THEN cores
                                               ELSE ram END, 0) END AS DOUBLE) AS value
FROM p CROSS JOIN f
LEFT JOIN q ON q.project_id = p.id AND q.resource = f.resource LEFT JOIN u ON u.project_id = p.id
"""

FLAVOR_SIZE_MISMATCH_SQL = """
SELECT i.uuid, i.project_id, i.instance_type_id, f.name AS flavor_name,
       f.id IS NOT NULL AS flavor_found,
       i.vcpus, f.vcpus AS flavor_vcpus, i.memory_mb, f.memory_mb AS flavor_memory_mb,
       i.root_gb, f.root_gb AS flavor_root_gb
FROM nova_instances i LEFT JOIN nova_flavors f ON f.id = i.instance_type_id
WHERE i.deleted = 0
  AND (f.id IS NULL
       OR i.vcpus IS DISTINCT FROM f.vcpus
       OR i.memory_mb IS DISTINCT FROM f.memory_mb
       OR i.root_gb IS DISTINCT FROM f.root_gb)
"""
