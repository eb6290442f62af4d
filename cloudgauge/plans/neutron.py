"""Networking metrics and reports: ports, subnets, addresses, pools, quotas and agents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.addresses import with_cidr, with_range_size
from ..operators.common import bool_text, digest, int_text, latest_per_key, text
from ..operators.prefixes import capacity
from ..operators.projects import resolve_tenants
from ..operators.samples import MetricSet, count_family, union_all
from ..sources.catalog import Catalog, MissingTable
from . import keystone

SUBSYSTEM = "neutron"

# Network quota defaults when a project has no override.
NETWORK_QUOTA_DEFAULTS = {
    "floatingip": 50, "network": 100, "port": 500, "rbac_policy": 10, "router": 10,
    "security_group": 10, "security_group_rule": 100, "subnet": 100, "subnetpool": -1,
}

# Which table holds each countable network resource.
RESOURCE_TABLES = {
    "floatingip": "neutron_floatingips", "network": "neutron_networks", "port": "neutron_ports",
    "router": "neutron_routers", "security_group": "neutron_securitygroups",
    "security_group_rule": "neutron_securitygrouprules", "subnet": "neutron_subnets",
    "rbac_policy": "neutron_networkrbacs", "subnetpool": "neutron_subnetpools",
}

# Heartbeat ages (seconds): agents count as alive at most 75 s, L3 agents under 75 s.
AGENT_ALIVE_SECONDS = 75
LB_OWNER = "neutron:LOADBALANCERV2"
FLOATING_OWNER = "network:floatingip"


# ---------------------------------------------------------------- addresses

def _build_distinct_allocations(catalog: Catalog) -> DataFrame:
    """Allocations with exported copies removed: one row per (ip, subnet, network)."""
    return catalog["neutron_ipallocations"].select("ip_address", "subnet_id", "network_id", "port_id").distinct()


def distinct_allocations(catalog: Catalog) -> DataFrame:
    """Shared view of :func:`_build_distinct_allocations`, built once per catalog."""
    return catalog.view("neutron_distinct_allocations", _build_distinct_allocations)


def ip_range_sizes(catalog: Catalog) -> DataFrame:
    """Every allocation pool range with its inclusive size (0 when invalid)."""
    pools = catalog["neutron_ipallocationpools"].select("id", "subnet_id", "first_ip", "last_ip")
    return with_range_size(pools, "first_ip", "last_ip", "size")


def subnet_pool_totals(catalog: Catalog) -> DataFrame:
    """Per subnet id: summed size of its distinct ranges (equal ranges count once)."""
    pools = catalog["neutron_ipallocationpools"].filter(F.col("subnet_id").isNotNull())
    ranges = pools.select("subnet_id", "first_ip", "last_ip").distinct()
    sized = with_range_size(ranges, "first_ip", "last_ip", "size")
    return sized.groupBy("subnet_id").agg(F.sum("size").alias("total"))


def _subnet_network(catalog: Catalog, inner: bool) -> DataFrame:
    """Subnets with their network's id and name.

    With a network table loaded the network is joined (inner when only subnets on a
    known network count); without one, every subnet keeps its own network id and an
    empty network name.
    """
    subnets = catalog["neutron_subnets"]
    networks = catalog.get("neutron_networks")
    if networks is None:
        return subnets.withColumn("net_id", F.col("network_id")).withColumn(
            "network_name", F.lit(None).cast("string"))
    n = networks.select(F.col("id").alias("net_id"), F.col("name").alias("network_name"))
    return subnets.join(n, subnets["network_id"] == n["net_id"], "inner" if inner else "left")


IP_LABELS = ("cidr", "ip_version", "network_id", "network_name", "project_id", "subnet_name")


def _ip_labels(df: DataFrame) -> list[Column]:
    return [text("cidr").alias("cidr"), int_text("ip_version").alias("ip_version"),
            text("net_id").alias("network_id"), text("network_name").alias("network_name"),
            text("project_id").alias("project_id"), text("name").alias("subnet_name")]


def ip_used_metrics(catalog: Catalog) -> MetricSet:
    """``network_ip_availabilities_used`` per subnet: distinct addresses allocated in it."""
    used = (distinct_allocations(catalog).groupBy("subnet_id")
            .agg(F.count(F.lit(1)).alias("used")))
    subnets = _subnet_network(catalog, inner=False)
    joined = subnets.join(used, subnets["id"] == used["subnet_id"], "left")
    frame = joined.select(*_ip_labels(joined),
                          F.coalesce("used", F.lit(0)).cast("double").alias("value"))
    return MetricSet(SUBSYSTEM).add("network_ip_availabilities_used", frame, IP_LABELS)


def ip_total_metrics(catalog: Catalog) -> MetricSet:
    """``network_ip_availabilities_total`` per subnet on a known network: pool capacity."""
    totals = subnet_pool_totals(catalog)
    subnets = _subnet_network(catalog, inner=True)
    joined = subnets.join(totals, subnets["id"] == totals["subnet_id"], "left")
    frame = joined.select(*_ip_labels(joined),
                          F.coalesce("total", F.lit(0.0)).alias("value"))
    return MetricSet(SUBSYSTEM).add("network_ip_availabilities_total", frame, IP_LABELS)


def subnet_ip_utilization(catalog: Catalog) -> DataFrame:
    """Per subnet: pool capacity, distinct allocated addresses, free and fill ratio."""
    subnets = catalog["neutron_subnets"]
    totals = subnet_pool_totals(catalog)
    used = (catalog["neutron_ipallocations"].groupBy("subnet_id")
            .agg(F.count_distinct("ip_address").alias("used")))
    out = (subnets.select(F.col("id").alias("subnet_id"), "network_id", "project_id",
                          "ip_version", "cidr")
           .join(totals, "subnet_id", "left").join(used, "subnet_id", "left"))
    total = F.coalesce("total", F.lit(0.0))
    used_c = F.coalesce("used", F.lit(0)).cast("bigint")
    return out.select("subnet_id", "network_id", "project_id", "ip_version", "cidr",
                      total.alias("total"), used_c.alias("used"),
                      (total - used_c).alias("free"),
                      F.when(total == 0, F.lit(None).cast("double"))
                      .otherwise(used_c / total).alias("ratio"))


def subnet_cidr_check(catalog: Catalog) -> DataFrame:
    """Subnets whose CIDR text does not parse; pooled ones block pool capacity metrics."""
    subnets = catalog["neutron_subnets"]
    return (with_cidr(subnets, "cidr", "c").filter(F.col("c_family").isNull())
            .select("id", "network_id", "subnetpool_id", "cidr",
                    F.col("subnetpool_id").isNotNull().alias("blocks_pool_metrics")))


def ip_allocation_conflicts(catalog: Catalog) -> DataFrame:
    """(subnet, address) pairs allocated more than once, with distinct ports and whether
    all the rows are exact copies (NULL equal to NULL).

    Rows are first reduced to their distinct variants ``(subnet, address, port,
    network)`` with a count, a partial aggregate that shrinks copies before any
    shuffle; the second level then needs a single distinct count, so no row is
    expanded per distinct aggregate.
    """
    alloc = catalog["neutron_ipallocations"]
    variants = (alloc.groupBy("subnet_id", "ip_address", "port_id", "network_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (variants.groupBy("subnet_id", "ip_address").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct("port_id").alias("ports"),
        (F.count(F.lit(1)) == 1).alias("exact_repeats"))
        .filter(F.col("rows") > 1))


# ---------------------------------------------------------------- subnets, networks

def subnet_metrics(catalog: Catalog) -> MetricSet:
    """``subnet`` info per subnet (DNS servers and tags sorted) and the ``subnets`` count."""
    subnets = catalog["neutron_subnets"]
    dns = catalog.get("neutron_dnsnameservers")
    if dns is not None:
        d = (dns.groupBy("subnet_id").agg(
            F.array_join(F.array_sort(F.collect_set("address")), ",").alias("dns_nameservers")))
        subnets = subnets.join(d, subnets["id"] == d["subnet_id"], "left").drop("subnet_id")
    else:
        subnets = subnets.withColumn("dns_nameservers", F.lit(""))
    subnets = _with_tags(catalog, subnets)
    labels = ("cidr", "dns_nameservers", "enable_dhcp", "gateway_ip", "id", "name",
              "network_id", "tags", "tenant_id")
    info = subnets.select(
        text("cidr").alias("cidr"), text("dns_nameservers").alias("dns_nameservers"),
        bool_text("enable_dhcp").alias("enable_dhcp"), text("gateway_ip").alias("gateway_ip"),
        "id", text("name").alias("name"), text("network_id").alias("network_id"),
        text("tags").alias("tags"), text("project_id").alias("tenant_id"),
        F.lit(1.0).alias("value"))
    return (MetricSet(SUBSYSTEM, columns=labels)
            .add("subnet", info, labels).add("subnets", count_family(info)))


def _with_tags(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Add the sorted, comma-joined tags of each row's standard attribute id."""
    tags = catalog.get("neutron_tags")
    if tags is None:
        return df.withColumn("tags", F.lit(""))
    t = tags.groupBy("standard_attr_id").agg(
        F.array_join(F.array_sort(F.collect_set("tag")), ",").alias("tags"))
    return df.join(t, "standard_attr_id", "left")


def networks_of_subnets(subnets: DataFrame) -> DataFrame:
    """Stand-in for a missing network table: every network that a subnet names.

    Its project is the smallest one of its subnets; name and status are unknown.
    """
    nets = subnets.groupBy(F.col("network_id").alias("id")).agg(F.min("project_id").alias("project_id"))
    return nets.select("id", F.lit(None).cast("string").alias("name"), "project_id",
                       F.lit(None).cast("string").alias("status"),
                       F.lit(None).cast("bigint").alias("standard_attr_id"))


def network_metrics(catalog: Catalog) -> MetricSet:
    """``network`` info per network and segment (value 0) and the ``networks`` count.

    Subnet ids are gathered per network before joining, so a network with many
    subnets never multiplies with its tags.
    """
    networks = catalog.get("neutron_networks")
    if networks is None:
        networks = networks_of_subnets(catalog["neutron_subnets"])
    subnet_lists = (catalog["neutron_subnets"].groupBy("network_id").agg(
        F.array_join(F.array_sort(F.collect_set("id")), ",").alias("subnets")))
    n = networks.join(subnet_lists, networks["id"] == subnet_lists["network_id"], "left") \
        .drop("network_id")
    segments = catalog.get("neutron_networksegments")
    if segments is not None:
        seg = segments.select(F.col("network_id").alias("__sn"), "network_type",
                              "physical_network", "segmentation_id").distinct()
        n = n.join(seg, n["id"] == seg["__sn"], "left").drop("__sn")
    else:
        n = (n.withColumn("network_type", F.lit(None).cast("string"))
             .withColumn("physical_network", F.lit(None).cast("string"))
             .withColumn("segmentation_id", F.lit(None).cast("int")))
    external = catalog.get("neutron_externalnetworks")
    if external is not None:
        e = external.select(F.col("network_id").alias("__en")).distinct()
        n = n.join(e, n["id"] == e["__en"], "left").withColumn(
            "is_external", F.col("__en").isNotNull()).drop("__en")
    else:
        n = n.withColumn("is_external", F.lit(False))
    rbacs = catalog.get("neutron_networkrbacs")
    if rbacs is not None:
        r = (rbacs.filter((F.col("target_project") == "*") & (F.col("action") == "access_as_shared"))
             .select(F.col("object_id").alias("__ro")).distinct())
        n = n.join(r, n["id"] == r["__ro"], "left").withColumn(
            "is_shared", F.col("__ro").isNotNull()).drop("__ro")
    else:
        n = n.withColumn("is_shared", F.lit(False))
    n = _with_tags(catalog, n)
    labels = ("id", "is_external", "is_shared", "name", "provider_network_type",
              "provider_physical_network", "provider_segmentation_id", "status", "subnets",
              "tags", "tenant_id")
    info = n.select(
        "id", bool_text("is_external").alias("is_external"),
        bool_text("is_shared").alias("is_shared"), text("name").alias("name"),
        text("network_type").alias("provider_network_type"),
        text("physical_network").alias("provider_physical_network"),
        text("segmentation_id").alias("provider_segmentation_id"),
        text("status").alias("status"), text("subnets").alias("subnets"),
        text("tags").alias("tags"), text("project_id").alias("tenant_id"),
        F.lit(0.0).alias("value"))
    return (MetricSet(SUBSYSTEM, columns=labels)
            .add("network", info, labels).add("networks", count_family(info)))


# ---------------------------------------------------------------- ports

def _build_port_inventory(catalog: Catalog) -> DataFrame:
    """One row per distinct port row and binding type, with its sorted fixed IPs.

    Allocations are listed per port before the join (the NULL port of reserved
    addresses is left out there). A port with two bindings of one type lists each
    address twice, as a join of the three tables would. Both tables are partitioned by port
    once, which serves removing copies, grouping and joining.
    """
    ports = catalog["neutron_ports"].select(
        "id", "mac_address", "device_owner", "status", "network_id", "admin_state_up",
        "ip_allocation").repartition("id").distinct()
    ips = (catalog["neutron_ipallocations"].filter(F.col("port_id").isNotNull())
           .select("port_id", "ip_address", "subnet_id", "network_id").repartition("port_id").distinct()
           .groupBy("port_id").agg(F.collect_list("ip_address").alias("ips")))
    bindings = catalog.get("neutron_ml2_port_bindings")
    if bindings is not None:
        b = bindings.groupBy("port_id", "vif_type").agg(F.count(F.lit(1)).alias("copies"))
        ports = ports.join(b.withColumnRenamed("port_id", "__bp"),
                           ports["id"] == F.col("__bp"), "left").drop("__bp")
    else:
        ports = ports.withColumn("vif_type", F.lit(None).cast("string")) \
            .withColumn("copies", F.lit(None).cast("bigint"))
    joined = ports.join(ips, ports["id"] == ips["port_id"], "left")
    repeated = F.flatten(F.array_repeat(F.coalesce("ips", F.array().cast("array<string>")),
                                        F.coalesce(F.col("copies"), F.lit(1)).cast("int")))
    return joined.select(
        "id", "mac_address", "device_owner", "status", "network_id", "admin_state_up",
        "ip_allocation", F.col("vif_type").alias("binding_vif_type"),
        F.array_join(F.array_sort(repeated), ",").alias("fixed_ips"))


def port_inventory(catalog: Catalog) -> DataFrame:
    """Shared view of :func:`_build_port_inventory`, built once per catalog."""
    return catalog.view("neutron_port_inventory", _build_port_inventory)


def port_metrics(catalog: Catalog) -> MetricSet:
    """``port`` info per port and binding type (value 1)."""
    inv = port_inventory(catalog)
    labels = ("admin_state_up", "binding_vif_type", "device_owner", "fixed_ips", "mac_address",
              "network_id", "status", "uuid")
    info = inv.select(
        bool_text("admin_state_up").alias("admin_state_up"),
        text("binding_vif_type").alias("binding_vif_type"),
        text("device_owner").alias("device_owner"), text("fixed_ips").alias("fixed_ips"),
        text("mac_address").alias("mac_address"), text("network_id").alias("network_id"),
        text("status").alias("status"), F.col("id").alias("uuid"), F.lit(1.0).alias("value"))
    return MetricSet(SUBSYSTEM, columns=labels).add("port", info, labels)


def port_health_metrics(catalog: Catalog) -> MetricSet:
    """``ports``, ``ports_lb_not_active`` and ``ports_no_ips`` over the port inventory.

    Without binding rows, which repeat ports, only what decides the counts is shuffled: the id,
    two flags and a 16-byte digest that tells the rows of one id apart.
    """
    late = (F.col("device_owner") == LB_OWNER) & (F.coalesce("status", F.lit("")) != "ACTIVE")
    needs_ip = F.coalesce("ip_allocation", F.lit("")) != "none"
    if catalog.has("neutron_ml2_port_bindings"):
        rows = port_inventory(catalog).select(late.alias("late"), (needs_ip & (F.col("fixed_ips") == "")).alias("bare"))
    else:
        columns = ["mac_address", "device_owner", "status", "network_id", "admin_state_up", "ip_allocation"]
        a, b = digest(*columns)
        ports = catalog["neutron_ports"].select(
            "id", late.alias("late"), needs_ip.alias("needs_ip"), a.alias("a"), b.alias("b")).repartition("id").distinct()
        holders = catalog["neutron_ipallocations"].select(F.col("port_id").alias("id"), F.lit(True).alias("held"))
        rows = (ports.join(holders.where("id is not null").repartition("id").distinct(), "id", "left")
                .select("late", (F.col("needs_ip") & F.col("held").isNull()).alias("bare")))
    counts = rows.agg(F.count(F.lit(1)).cast("double").alias("ports"), F.count_if("late").cast("double").alias("lb"),
                      F.count_if("bare").cast("double").alias("noip"))
    long = counts.select(F.inline(F.array(
        F.struct(F.lit("ports").alias("family"), F.col("ports").alias("value")),
        F.struct(F.lit("ports_lb_not_active").alias("family"), F.col("lb").alias("value")),
        F.struct(F.lit("ports_no_ips").alias("family"), F.col("noip").alias("value")))))
    return MetricSet(SUBSYSTEM).add_many(long, "family", (),
                                         ("ports", "ports_lb_not_active", "ports_no_ips"))


def orphan_compute_ports(catalog: Catalog) -> DataFrame:
    """Compute-owned ports whose server is not a live instance, with their address count.

    The test is made per port row (a repeated port id may have rows that differ);
    then each id keeps one row, the smallest ``(network_id, project_id, device_id)``,
    so that the result does not depend on scan order. Live servers are reduced to
    their distinct uuids before the anti join.
    """
    ports = catalog["neutron_ports"].filter(F.col("device_owner").startswith("compute:"))
    live = catalog["nova_instances"].filter(F.col("deleted") == 0).select("uuid").distinct()
    orphans = ports.join(live, ports["device_id"] == live["uuid"], "left_anti")
    picked = orphans.groupBy("id").agg(
        F.min(F.struct("network_id", "project_id", "device_id")).alias("__row"))
    ips = (catalog["neutron_ipallocations"].filter(F.col("port_id").isNotNull())
           .select("port_id", "ip_address", "subnet_id").distinct()
           .groupBy("port_id").agg(F.count(F.lit(1)).alias("ips")))
    out = picked.join(ips, picked["id"] == ips["port_id"], "left")
    return out.select(F.col("id").alias("port_id"), F.col("__row.network_id").alias("network_id"),
                      F.col("__row.project_id").alias("project_id"),
                      F.col("__row.device_id").alias("device_id"),
                      F.coalesce("ips", F.lit(0)).cast("bigint").alias("ips"))


# ---------------------------------------------------------------- routers, floating IPs

def router_inventory(catalog: Catalog) -> DataFrame:
    """Routers with the network of their gateway port (empty without one)."""
    routers = catalog["neutron_routers"]
    # A repeated port id keeps its smallest network id, so the result is deterministic.
    gateways = routers.select(F.col("gw_port_id").alias("id"))
    ports = (catalog["neutron_ports"].join(gateways, "id", "left_semi")
             .groupBy("id").agg(F.min("network_id").alias("__gwnet")))
    r = routers.join(ports.withColumnRenamed("id", "__gw"), routers["gw_port_id"] == F.col("__gw"),
                     "left")
    return r.select("id", "name", "status", "admin_state_up", "project_id",
                    F.coalesce("__gwnet", F.lit("")).alias("external_network_id"))


def router_metrics(catalog: Catalog) -> MetricSet:
    """``router`` info, ``routers`` count and ``routers_not_active`` (NULL included)."""
    inv = router_inventory(catalog)
    labels = ("admin_state_up", "external_network_id", "id", "name", "project_id", "status")
    info = inv.select(bool_text("admin_state_up").alias("admin_state_up"),
                      "external_network_id", "id", text("name").alias("name"),
                      text("project_id").alias("project_id"), text("status").alias("status"),
                      F.lit(1.0).alias("value"))
    not_active = inv.agg(F.count_if(F.coalesce("status", F.lit("")) != "ACTIVE")
                         .cast("double").alias("value"))
    return (MetricSet(SUBSYSTEM, columns=labels).add("router", info, labels)
            .add("routers", count_family(inv)).add("routers_not_active", not_active))


def floating_ips(catalog: Catalog) -> DataFrame:
    """Floating IPs; without their table, rebuilt from the ports that hold their addresses.

    Such a port stands for one floating IP: its id, project, network and lowest address (as text)
    are known. Router and status are not and stay NULL.
    """
    stored = catalog.get("neutron_floatingips")
    if stored is not None:
        return stored
    ports = (catalog["neutron_ports"].where(F.col("device_owner") == FLOATING_OWNER)
             .select("id", "project_id", "network_id").distinct())
    held = catalog["neutron_ipallocations"].select(F.col("port_id").alias("id"), "ip_address")
    addressed = (ports.join(held, "id", "left").groupBy("id", "project_id", "network_id")
                 .agg(F.array_min(F.collect_set("ip_address")).alias("ip")))
    none = F.lit(None).cast("string")
    return addressed.select(
        "id", "project_id", F.col("ip").alias("floating_ip_address"), F.col("network_id").alias("floating_network_id"),
        none.alias("router_id"), none.alias("status"))


def floating_ip_metrics(catalog: Catalog) -> MetricSet:
    """``floating_ip`` info, the count, and those with a router but not active."""
    fips = floating_ips(catalog)
    labels = ("floating_ip_address", "floating_network_id", "id", "project_id", "router_id",
              "status")
    info = fips.select(*[text(c).alias(c) for c in labels], F.lit(1.0).alias("value"))
    bad = (F.coalesce("router_id", F.lit("")) != "") & (F.coalesce("status", F.lit("")) != "ACTIVE")
    # One aggregate over one scan gives both numbers.
    counts = fips.agg(F.count(F.lit(1)).cast("double").alias("all"), F.count_if(bad).cast("double").alias("bad"))
    long = counts.select(F.inline(F.array(
        F.struct(F.lit("floating_ips").alias("family"), F.col("all").alias("value")),
        F.struct(F.lit("floating_ips_associated_not_active").alias("family"), F.col("bad").alias("value")))))
    return (MetricSet(SUBSYSTEM, columns=labels).add("floating_ip", info, labels)
            .add_many(long, "family", (), ("floating_ips", "floating_ips_associated_not_active")))


def security_group_metrics(catalog: Catalog) -> MetricSet:
    """``security_groups``: the number of security groups."""
    return MetricSet(SUBSYSTEM).add("security_groups", count_family(catalog["neutron_securitygroups"]))


# ---------------------------------------------------------------- agents

def agents(catalog: Catalog, as_of: Column) -> DataFrame:
    """Network agents with admin state and liveness (heartbeat at most 75 s before ``as_of``)."""
    a = catalog["neutron_agents"]
    age = F.timestamp_diff("SECOND", F.col("heartbeat_timestamp"), as_of)
    return a.select(
        "id", "agent_type", F.col("binary").alias("service"), F.col("host").alias("hostname"),
        F.when(F.col("admin_state_up") == F.lit(True), F.lit("enabled")).otherwise(F.lit("disabled"))
        .alias("admin_state"),
        F.col("availability_zone").alias("zone"),
        F.when(age <= AGENT_ALIVE_SECONDS, F.lit(1)).otherwise(F.lit(0)).alias("alive"))


def agent_metrics(catalog: Catalog, as_of: Column) -> MetricSet:
    """``agent_state`` per network agent: 1 when its heartbeat is at most 75 s old."""
    a = agents(catalog, as_of)
    labels = ("id", "hostname", "service", "adminState", "zone")
    frame = a.select("id", text("hostname").alias("hostname"), text("service").alias("service"),
                     F.col("admin_state").alias("adminState"), text("zone").alias("zone"),
                     F.col("alive").cast("double").alias("value"))
    return MetricSet(SUBSYSTEM, columns=labels).add("agent_state", frame, labels)


def l3_agent_metrics(catalog: Catalog, as_of: Column) -> MetricSet:
    """``l3_agent_of_router`` per HA binding with an agent id: 1 when the agent's
    heartbeat is under 75 s old; a missing agent gives 0."""
    b = catalog["neutron_ha_router_agent_port_bindings"].filter(F.col("l3_agent_id").isNotNull())
    a = catalog["neutron_agents"].select(F.col("id").alias("__aid"), "host", "admin_state_up",
                                         "heartbeat_timestamp")
    j = b.join(a, b["l3_agent_id"] == a["__aid"], "left")
    age = F.timestamp_diff("SECOND", F.col("heartbeat_timestamp"), as_of)
    alive = F.coalesce(age < AGENT_ALIVE_SECONDS, F.lit(False))
    labels = ("router_id", "l3_agent_id", "ha_state", "agent_alive", "agent_admin_up", "agent_host")
    frame = j.select("router_id", "l3_agent_id", text("state").alias("ha_state"),
                     bool_text(alive).alias("agent_alive"),
                     bool_text("admin_state_up").alias("agent_admin_up"),
                     text("host").alias("agent_host"),
                     F.when(alive, F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"))
    return MetricSet(SUBSYSTEM, columns=labels).add("l3_agent_of_router", frame, labels)


# ---------------------------------------------------------------- counts and quotas

def resource_counts(catalog: Catalog) -> DataFrame:
    """Per project and resource kind, how many rows of that resource it owns.

    Only the resource tables that loaded take part. The nine projections are unioned
    and counted in one aggregate.
    """
    parts = [catalog[table].select("project_id", F.lit(resource).alias("resource"))
             for resource, table in RESOURCE_TABLES.items() if catalog.has(table)]
    if not parts:
        return catalog.spark.createDataFrame([], "project_id string, resource string, cnt bigint")
    return (union_all(parts).filter(F.col("project_id").isNotNull())
            .groupBy("project_id", "resource").agg(F.count(F.lit(1)).alias("cnt")))


def quota_overrides(catalog: Catalog) -> DataFrame | None:
    """Network quota override rows with a project, or None without the table."""
    quotas = catalog.get("neutron_quotas")
    if quotas is None:
        return None
    return quotas.filter(F.col("project_id").isNotNull()).select(
        "id", "project_id", "resource", F.col("limit"))


def quota_metrics(catalog: Catalog) -> MetricSet:
    """``quota_<resource>`` per tenant for nine resources: limit, used and reserved (0).

    Tenants are known projects plus projects with an override row. For a repeated
    override the row with the largest id wins; a NULL limit reads as 0.
    """
    dim = keystone.dimension(catalog)
    over = quota_overrides(catalog)
    tenant_parts = []
    if dim is not None:
        tenant_parts.append(dim.select(F.col("id").alias("tenant_id")))
    if over is not None:
        tenant_parts.append(over.select(F.col("project_id").alias("tenant_id")))
    if not tenant_parts:
        raise MissingTable("keystone_project")
    tenants = union_all(tenant_parts).distinct()
    resources = tuple(NETWORK_QUOTA_DEFAULTS)
    grid = tenants
    if over is not None:
        latest = latest_per_key(over.filter(F.col("resource").isin(*resources)),
                                ["project_id", "resource"], "id", ["limit"])
        pivot = latest.groupBy("project_id").agg(*[
            F.max(F.when(F.col("resource") == r, F.coalesce("limit", F.lit(0)))).alias(f"q_{r}")
            for r in resources])
        grid = grid.join(pivot, grid["tenant_id"] == pivot["project_id"], "left").drop("project_id")
    else:
        for r in resources:
            grid = grid.withColumn(f"q_{r}", F.lit(None).cast("int"))
    counts = resource_counts(catalog)
    used = counts.groupBy("project_id").agg(*[
        F.sum(F.when(F.col("resource") == r, F.col("cnt"))).alias(f"u_{r}") for r in resources])
    grid = grid.join(used, grid["tenant_id"] == used["project_id"], "left").drop("project_id")
    grid = resolve_tenants(grid, "tenant_id", dim)
    structs = []
    for r, default in NETWORK_QUOTA_DEFAULTS.items():
        for kind, value in (("limit", F.coalesce(F.col(f"q_{r}"), F.lit(default))),
                            ("used", F.coalesce(F.col(f"u_{r}"), F.lit(0))),
                            ("reserved", F.lit(0))):
            structs.append(F.struct(F.lit(f"quota_{r}").alias("family"),
                                    F.lit(kind).alias("type"),
                                    value.cast("double").alias("value")))
    long = grid.select("tenant", F.inline(F.array(*structs)))
    labels = ("tenant", "type")
    return MetricSet(SUBSYSTEM, columns=labels).add_many(
        long, "family", labels, tuple(f"quota_{r}" for r in resources))


# ---------------------------------------------------------------- subnet pools

def subnet_pools(catalog: Catalog) -> DataFrame:
    """Pools with their prefixes joined by commas (empty text without any)."""
    pools = catalog["neutron_subnetpools"]
    prefixes = catalog["neutron_subnetpoolprefixes"].groupBy("subnetpool_id").agg(
        F.array_join(F.array_sort(F.collect_list("cidr")), ",").alias("prefixes"))
    j = pools.join(prefixes, pools["id"] == prefixes["subnetpool_id"], "left")
    return j.select("id", "ip_version", "max_prefixlen", "min_prefixlen", "default_prefixlen",
                    "project_id", "name", F.coalesce("prefixes", F.lit("")).alias("prefixes"))


def subnet_pool_capacity_metrics(catalog: Catalog) -> MetricSet:
    """``subnets_total``, ``subnets_used`` and ``subnets_free`` per pool prefix and length."""
    cap = capacity(catalog["neutron_subnetpools"], catalog["neutron_subnetpoolprefixes"],
                   catalog["neutron_subnets"])
    labels = ("ip_version", "prefix", "prefix_length", "project_id", "subnet_pool_id",
              "subnet_pool_name")
    long = cap.select(
        int_text("ip_version").alias("ip_version"), "prefix",
        int_text("prefix_length").alias("prefix_length"), text("project_id").alias("project_id"),
        F.col("pool_id").alias("subnet_pool_id"), text("name").alias("subnet_pool_name"),
        F.inline(F.array(
            F.struct(F.lit("subnets_total").alias("family"), F.col("total").alias("value")),
            F.struct(F.lit("subnets_used").alias("family"), F.col("used").alias("value")),
            F.struct(F.lit("subnets_free").alias("family"), F.col("free").alias("value")))))
    return MetricSet(SUBSYSTEM, columns=labels).add_many(
        long, "family", labels, ("subnets_total", "subnets_used", "subnets_free"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the networking reports return, over the dump tables
# registered as views under their own names. Tests run them in DuckDB.

IP_ALLOCATION_CONFLICTS_SQL = """
SELECT subnet_id, ip_address, count(*) AS rows, count(DISTINCT port_id) AS ports,
       count(DISTINCT port_id) + max(CASE WHEN port_id IS NULL THEN 1 ELSE 0 END) = 1
       AND count(DISTINCT network_id) = 1 AS exact_repeats
FROM neutron_ipallocations
GROUP BY subnet_id, ip_address
HAVING count(*) > 1
"""

ORPHAN_COMPUTE_PORTS_SQL = """
WITH live AS (SELECT DISTINCT uuid FROM nova_instances WHERE deleted = 0),
p AS (SELECT * FROM neutron_ports
      WHERE starts_with(device_owner, 'compute:')
        AND (device_id IS NULL OR device_id = ''
             OR NOT EXISTS (SELECT 1 FROM live WHERE live.uuid = device_id))),
ips AS (SELECT port_id, count(*) AS ips
        FROM (SELECT DISTINCT port_id, ip_address, subnet_id FROM neutron_ipallocations
              WHERE port_id IS NOT NULL)
        GROUP BY port_id)
SELECT p.id AS port_id, coalesce(max(ips.ips), 0) AS ips
FROM p LEFT JOIN ips ON ips.port_id = p.id
GROUP BY p.id
"""

NETWORK_RESOURCE_COUNTS_SQL = """
SELECT project_id, 'port' AS resource, count(*) AS cnt
FROM neutron_ports WHERE project_id IS NOT NULL GROUP BY project_id
UNION ALL
SELECT project_id, 'subnet', count(*)
FROM neutron_subnets WHERE project_id IS NOT NULL GROUP BY project_id
UNION ALL
SELECT project_id, 'router', count(*)
FROM neutron_routers WHERE project_id IS NOT NULL GROUP BY project_id
"""

PORT_HEALTH_COUNTS_SQL = """
WITH ports AS (
  SELECT DISTINCT id, mac_address, device_owner, status, network_id, admin_state_up,
         ip_allocation
  FROM neutron_ports),
ips AS (SELECT port_id, count(*) AS n
        FROM (SELECT DISTINCT port_id, ip_address, subnet_id, network_id
              FROM neutron_ipallocations WHERE port_id IS NOT NULL)
        GROUP BY port_id),
inv AS (SELECT p.*, coalesce(ips.n, 0) AS n_ips FROM ports p LEFT JOIN ips ON ips.port_id = p.id)
SELECT 'ports' AS metric, CAST(count(*) AS DOUBLE) AS value FROM inv
UNION ALL
SELECT 'ports_lb_not_active',
       CAST(count(*) FILTER (WHERE device_owner = 'neutron:LOADBALANCERV2'
                              AND coalesce(status, '') <> 'ACTIVE') AS DOUBLE) FROM inv
UNION ALL
SELECT 'ports_no_ips',
       CAST(count(*) FILTER (WHERE n_ips = 0 AND coalesce(ip_allocation, '') <> 'none')
            AS DOUBLE) FROM inv
"""

# The network quota grid for dumps holding ports and subnets but no quota overrides:
# known projects, default limits, used counts of ports and subnets.
QUOTA_METRICS_SQL = """
WITH p AS (SELECT id, name FROM keystone_project WHERE is_domain = false),
d(resource, dflt) AS (VALUES ('floatingip', 50), ('network', 100), ('port', 500),
  ('rbac_policy', 10), ('router', 10), ('security_group', 10), ('security_group_rule', 100),
  ('subnet', 100), ('subnetpool', -1)),
t(type) AS (VALUES ('limit'), ('used'), ('reserved')),
u AS (SELECT project_id, 'port' AS resource, count(*) AS n
      FROM neutron_ports WHERE project_id IS NOT NULL GROUP BY project_id
      UNION ALL
      SELECT project_id, 'subnet', count(*)
      FROM neutron_subnets WHERE project_id IS NOT NULL GROUP BY project_id
      UNION ALL
      SELECT project_id, 'router', count(*)
      FROM neutron_routers WHERE project_id IS NOT NULL GROUP BY project_id)
SELECT 'quota_' || d.resource AS metric, p.name AS tenant, t.type,
       CAST(CASE t.type WHEN 'limit' THEN d.dflt WHEN 'used' THEN coalesce(u.n, 0) ELSE 0 END
            AS DOUBLE) AS value
FROM p CROSS JOIN d CROSS JOIN t
LEFT JOIN u ON u.project_id = p.id AND u.resource = d.resource
"""

ROUTER_METRICS_SQL = """
WITH gw AS (SELECT id, min(network_id) AS net FROM neutron_ports GROUP BY id)
SELECT 'router' AS metric, CASE WHEN r.admin_state_up THEN 'true' ELSE 'false' END AS admin_state_up,
       coalesce(gw.net, '') AS external_network_id, coalesce(r.id, '') AS id,
       coalesce(r.name, '') AS name, coalesce(r.project_id, '') AS project_id,
       coalesce(r.status, '') AS status, 1.0 AS value
FROM neutron_routers r LEFT JOIN gw ON gw.id = r.gw_port_id
UNION ALL
SELECT 'routers', '', '', '', '', '', '', CAST(count(*) AS DOUBLE) FROM neutron_routers
UNION ALL
SELECT 'routers_not_active', '', '', '', '', '', '',
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'ACTIVE') AS DOUBLE) FROM neutron_routers
"""

NETWORK_METRICS_SQL = """
WITH n AS (
  SELECT network_id AS id, min(project_id) AS project_id,
         array_to_string(list_sort(list_distinct(list(id))), ',') AS subnets
  FROM neutron_subnets GROUP BY network_id)
SELECT 'network' AS metric, id, 'false' AS is_external, 'false' AS is_shared, '' AS name,
       '' AS provider_network_type, '' AS provider_physical_network,
       '' AS provider_segmentation_id, '' AS status, coalesce(subnets, '') AS subnets,
       '' AS tags, coalesce(project_id, '') AS tenant_id, 0.0 AS value
FROM n
UNION ALL
SELECT 'networks', '', '', '', '', '', '', '', '', '', '', '',
       CAST(count(*) AS DOUBLE) FROM n
"""

FLOATING_IPS_SQL = """
SELECT p.id, p.project_id, min(a.ip_address) AS floating_ip_address, p.network_id AS floating_network_id,
       CAST(NULL AS VARCHAR) AS router_id, CAST(NULL AS VARCHAR) AS status
FROM (SELECT DISTINCT id, project_id, network_id FROM neutron_ports WHERE device_owner = 'network:floatingip') p
LEFT JOIN neutron_ipallocations a ON a.port_id = p.id GROUP BY ALL
"""
