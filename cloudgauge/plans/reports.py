"""Cross-service reports: tenant footprint, project tree roll-up, quota row checks, overcommit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import digest, live_flag, live_int
from ..operators.hierarchy import ancestor_paths, roll_up
from ..operators.projects import resolve_tenants
from ..operators.samples import union_all
from ..sources.catalog import Catalog
from . import keystone, nova
from .addressing import public_address_register


def tenant_resource_footprint(catalog: Catalog) -> DataFrame:
    """Per project: live servers, vCPUs, memory, live volumes and GB, ports and addresses.

    Every measure is aggregated per project on its own table first (partial
    aggregates, so the shared project that owns a large share is no hot spot), then
    the per-project rows are joined, one row per project on each side. Addresses are counted per port, then summed per
    project through a join on the port, which is evenly spread. Ports and addresses are only
    matched and counted there, so 16-byte digests of them are shuffled, not their text.
    """
    inst = live_int(catalog["nova_instances"]).filter(F.col("project_id").isNotNull()) \
        .groupBy("project_id").agg(
            F.count(F.lit(1)).alias("instances"),
            F.sum(F.coalesce("vcpus", F.lit(0))).cast("bigint").alias("vcpus"),
            F.sum(F.coalesce("memory_mb", F.lit(0))).cast("bigint").alias("memory_mb"))
    vols = live_flag(catalog["cinder_volumes"]).filter(F.col("project_id").isNotNull()) \
        .groupBy("project_id").agg(
            F.count(F.lit(1)).alias("volumes"),
            F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("volume_gb"))
    ports = catalog["neutron_ports"].filter(F.col("project_id").isNotNull())
    port_counts = ports.groupBy("project_id").agg(F.count(F.lit(1)).alias("ports"))
    port, address, owned = digest("port_id"), digest("ip_address", "subnet_id"), digest("id")
    ips_per_port = (catalog["neutron_ipallocations"].filter(F.col("port_id").isNotNull())
                    .select(port[0].alias("p"), port[1].alias("q"), address[0].alias("a"), address[1].alias("b")).distinct()
                    .groupBy("p", "q").agg(F.count(F.lit(1)).alias("n")))
    owners = (ports.filter(F.col("id").isNotNull())
              .select(owned[0].alias("p"), owned[1].alias("q"), "project_id").distinct())
    ips = (owners.join(ips_per_port, ["p", "q"], "inner").groupBy("project_id")
           .agg(F.sum("n").cast("bigint").alias("ips")))
    # Full outer joins of the per-project aggregates keep every project found in any
    # table; each source table is scanned and aggregated once. Address counts exist
    # only for projects with ports.
    out = (inst.join(vols, "project_id", "full").join(port_counts, "project_id", "full")
           .join(ips, "project_id", "left"))
    out = resolve_tenants(out, "project_id", keystone.dimension(catalog))
    measures = ["instances", "vcpus", "memory_mb", "volumes", "volume_gb", "ports", "ips"]
    return out.select("project_id", "tenant",
                      *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])


def project_tree_rollup(catalog: Catalog) -> DataFrame:
    """Live server and vCPU counts per project, own and including all descendants.

    A project's parent is its ``parent_id`` when that is another non-domain project;
    otherwise it is a root. Projects on a parent cycle have no depth and keep their
    own values as totals.
    """
    dim = keystone.dimension(catalog)
    nodes = dim.select(F.col("id").alias("node"), F.col("parent_id").alias("p"))
    known = dim.select(F.col("id").alias("__k"))
    edges = nodes.join(known, nodes["p"] == known["__k"], "left").select(
        "node", F.when(F.col("__k") != F.col("node"), F.col("__k")).alias("parent"))
    paths = ancestor_paths(edges)
    own = (live_int(catalog["nova_instances"]).groupBy(F.col("project_id").alias("node"))
           .agg(F.count(F.lit(1)).alias("instances"),
                F.sum(F.coalesce("vcpus", F.lit(0))).cast("bigint").alias("vcpus")))
    totals = roll_up(paths, own, ["instances", "vcpus"])
    depth = paths.select("node", F.when(F.col("rooted"), F.size("path")).alias("depth"))
    out = totals.join(depth, "node")
    return out.select(
        F.col("node").alias("project_id"), F.col("depth").cast("int").alias("depth"),
        F.col("instances").cast("bigint").alias("own_instances"),
        F.col("vcpus").cast("bigint").alias("own_vcpus"),
        F.col("total_instances").cast("bigint").alias("total_instances"),
        F.col("total_vcpus").cast("bigint").alias("total_vcpus"))


def quota_row_conflicts(catalog: Catalog) -> DataFrame:
    """(service, project, resource) groups with two or more live quota rows.

    ``winner_id`` is the largest id (the row the limit jobs use); ``limits_differ``
    compares the limits with NULL read as 0.
    """
    parts = []
    if catalog.has("cinder_quotas"):
        parts.append(live_flag(catalog["cinder_quotas"]).select(
            F.lit("cinder").alias("service"), "project_id", "resource", "id", "hard_limit"))
    if catalog.has("nova_quotas"):
        parts.append(catalog["nova_quotas"].select(
            F.lit("nova").alias("service"), "project_id", "resource", "id", "hard_limit"))
    rows = union_all(parts)
    limit = F.coalesce("hard_limit", F.lit(0))
    return (rows.groupBy("service", "project_id", "resource").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("id").cast("bigint").alias("winner_id"),
        F.min("id").cast("bigint").alias("smallest_id"),
        (F.min(limit) != F.max(limit)).alias("limits_differ"))
        .filter(F.col("rows") > 1))


def hypervisor_overcommit(catalog: Catalog) -> DataFrame:
    """Per live hypervisor: usage against effective capacity, and drift from its servers.

    Effective capacity is the total times its allocation ratio (a NULL ratio counts
    as 1.0). ``overcommitted`` is true when the node reports more vCPUs, memory or
    disk in use than its effective capacity. The live servers placed on the node's
    host are summed per host first (a partial aggregate, so a host carrying many
    servers is no hot spot) and joined to the nodes, so the node's own usage can be
    compared with what its servers claim; two live nodes sharing a host both see
    that host's servers.
    """
    nodes = live_int(catalog["nova_compute_nodes"])
    placed = (live_int(catalog["nova_instances"]).filter(F.col("host").isNotNull())
              .groupBy(F.col("host").alias("__host")).agg(
                  F.count(F.lit(1)).alias("instances"),
                  F.sum(F.coalesce("vcpus", F.lit(0))).cast("bigint").alias("instance_vcpus"),
                  F.sum(F.coalesce("memory_mb", F.lit(0))).cast("bigint")
                  .alias("instance_memory_mb")))
    j = nodes.join(placed, nodes["host"] == placed["__host"], "left")

    def effective(total: str, ratio: str):
        return (F.coalesce(F.col(total), F.lit(0)).cast("double")
                * F.coalesce(F.col(ratio), F.lit(1.0)))

    out = j.select(
        "id", "host", "hypervisor_type",
        "vcpus", "vcpus_used", effective("vcpus", "cpu_allocation_ratio").alias("vcpus_effective"),
        "memory_mb", "memory_mb_used",
        effective("memory_mb", "ram_allocation_ratio").alias("memory_mb_effective"),
        "local_gb", "local_gb_used",
        effective("local_gb", "disk_allocation_ratio").alias("local_gb_effective"),
        F.coalesce("instances", F.lit(0)).cast("bigint").alias("instances"),
        F.coalesce("instance_vcpus", F.lit(0)).cast("bigint").alias("instance_vcpus"),
        F.coalesce("instance_memory_mb", F.lit(0)).cast("bigint").alias("instance_memory_mb"))
    over = ((F.col("vcpus_used") > F.col("vcpus_effective"))
            | (F.col("memory_mb_used") > F.col("memory_mb_effective"))
            | (F.col("local_gb_used") > F.col("local_gb_effective")))
    return out.withColumn("overcommitted", F.coalesce(over, F.lit(False)))


def abandoned_project_resources(catalog: Catalog) -> DataFrame:
    """Every live server, volume, router, subnet and port whose project is unknown or disabled.

    Resources without a project are left out.
    """
    kinds = [("server", live_int(catalog["nova_instances"]), "uuid"), ("volume", live_flag(catalog["cinder_volumes"]), "id"),
             *((kind, catalog[f"neutron_{kind}s"], "id") for kind in ("router", "subnet", "port"))]
    owned = union_all([rows.where("project_id <> ''").select(F.lit(kind).alias("kind"), F.col(key).alias("resource_id"), "project_id")
                       for kind, rows, key in kinds])
    known = catalog["keystone_project"].where("not is_domain").select(
        F.col("id").alias("project_id"), F.coalesce("enabled", F.lit(False)).alias("active"))
    reason = F.when(F.col("active").isNull(), "missing").otherwise("disabled")
    return (owned.join(known, "project_id", "left").where("active is null or not active")
            .select("kind", "resource_id", "project_id", reason.alias("reason")))


def host_failure_impact(catalog: Catalog) -> DataFrame:
    """Per live hypervisor what its failure takes down, and whether its zone has room for the servers.

    Room is what the other hypervisors of the same zone and type have left after their allocation
    ratios. Volumes and addresses are counted per server before they meet the hosts.
    """
    servers = live_int(catalog["nova_instances"]).where("host <> ''")
    on_host = servers.select("host", "uuid").distinct()
    load = servers.groupBy("host").agg(
        F.count(F.lit(1)).alias("servers"), F.count_distinct("project_id").alias("projects"),
        F.sum(F.coalesce("vcpus", F.lit(0))).alias("load_vcpus"), F.sum(F.coalesce("memory_mb", F.lit(0))).alias("load_memory_mb"))
    volumes = (live_flag(catalog["cinder_volumes"]).groupBy(F.col("instance_uuid").alias("uuid")).agg(F.count(F.lit(1)).alias("n"))
               .join(on_host, "uuid").groupBy("host").agg(F.sum("n").alias("volumes")))
    addresses = (public_address_register(catalog).where("server_id is not null")
                 .select(F.col("server_id").alias("uuid"), F.struct("subnet_id", "ip_address").alias("address"))
                 .join(on_host, "uuid").groupBy("host").agg(F.count_distinct("address").alias("public_addresses")))

    def left(size: str, ratio: str):
        # Decimals add up to the same whatever the order, so a node's own share can be taken off again.
        room = F.col(size) * F.coalesce(ratio, F.lit(1.0)) - F.col(f"{size}_used")
        return F.greatest(room, F.lit(0.0)).cast("decimal(28,8)").alias(f"own_{size}")

    group = ["zone", "hypervisor_type"]
    nodes = nova.zoned_nodes(catalog).select(F.col("id").alias("node_id"), "host", *group, left("vcpus", "cpu_allocation_ratio"),
                                             left("memory_mb", "ram_allocation_ratio"))
    room = nodes.groupBy(*group).agg(F.sum("own_vcpus").alias("all_vcpus"), F.sum("own_memory_mb").alias("all_memory_mb"))
    rows = nodes.join(room, group)
    for part in (load, volumes, addresses):
        rows = rows.join(part, "host", "left")

    def count(source: str, name: str):
        return F.coalesce(source, F.lit(0)).cast("bigint").alias(name)

    return rows.select(
        "node_id", "host", *group, count("servers", "servers"), count("projects", "projects"), count("load_vcpus", "vcpus"),
        count("load_memory_mb", "memory_mb"), count("volumes", "volumes"), count("public_addresses", "public_addresses"),
        *((F.col(f"all_{size}") - F.col(f"own_{size}")).cast("double").alias(f"spare_{size}") for size in ("vcpus", "memory_mb")),
    ).withColumn("absorbable", F.expr("vcpus <= spare_vcpus and memory_mb <= spare_memory_mb"))


def stale_quota_rows(catalog: Catalog) -> DataFrame:
    """Live quota override rows whose project is NULL or unknown to identity, for clean-up.

    Compute rows are all rows of the compute quota table; block storage rows are those
    not soft-deleted. A project is known when it is a non-domain identity project;
    ids compare exactly. The check is an anti join against the project ids.
    """
    parts = []
    if catalog.has("cinder_quotas"):
        parts.append(live_flag(catalog["cinder_quotas"]).select(
            F.lit("cinder").alias("service"), F.col("id").alias("quota_id"), "project_id",
            "resource", "hard_limit"))
    if catalog.has("nova_quotas"):
        parts.append(catalog["nova_quotas"].select(
            F.lit("nova").alias("service"), F.col("id").alias("quota_id"), "project_id",
            "resource", "hard_limit"))
    rows = union_all(parts)
    known = keystone.dimension(catalog).select(F.col("id").alias("project_id"))
    stale = rows.join(known, "project_id", "left_anti")
    return stale.select(
        "service", "quota_id", "project_id", "resource", "hard_limit",
        F.when(F.col("project_id").isNull(), F.lit("null_project"))
        .otherwise(F.lit("unknown_project")).alias("reason"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the cross-service reports return, over the dump
# tables registered as views under their own names. Tests run them in DuckDB.

TENANT_RESOURCE_FOOTPRINT_SQL = """
WITH dim AS (SELECT id, name FROM keystone_project WHERE is_domain = false),
i AS (SELECT project_id, count(*) AS instances, sum(coalesce(vcpus, 0)) AS vcpus,
             sum(coalesce(memory_mb, 0)) AS memory_mb
      FROM nova_instances WHERE deleted = 0 GROUP BY project_id),
v AS (SELECT project_id, count(*) AS volumes, sum(coalesce(size, 0)) AS volume_gb
      FROM cinder_volumes WHERE deleted = false GROUP BY project_id),
pt AS (SELECT project_id, count(*) AS ports FROM neutron_ports GROUP BY project_id),
pi AS (SELECT pp.project_id, count(*) AS ips
       FROM (SELECT DISTINCT project_id, id FROM neutron_ports) pp
       JOIN (SELECT DISTINCT port_id, ip_address, subnet_id FROM neutron_ipallocations) a
         ON a.port_id = pp.id
       GROUP BY pp.project_id),
ids AS (SELECT project_id FROM i UNION SELECT project_id FROM v UNION SELECT project_id FROM pt)
SELECT ids.project_id, coalesce(dim.name, ids.project_id) AS tenant,
       CAST(coalesce(i.instances, 0) AS BIGINT) AS instances,
       CAST(coalesce(i.vcpus, 0) AS BIGINT) AS vcpus,
       CAST(coalesce(i.memory_mb, 0) AS BIGINT) AS memory_mb,
       CAST(coalesce(v.volumes, 0) AS BIGINT) AS volumes,
       CAST(coalesce(v.volume_gb, 0) AS BIGINT) AS volume_gb,
       CAST(coalesce(pt.ports, 0) AS BIGINT) AS ports,
       CAST(coalesce(pi.ips, 0) AS BIGINT) AS ips
FROM ids LEFT JOIN dim ON dim.id = ids.project_id
LEFT JOIN i ON i.project_id = ids.project_id
LEFT JOIN v ON v.project_id = ids.project_id
LEFT JOIN pt ON pt.project_id = ids.project_id
LEFT JOIN pi ON pi.project_id = ids.project_id
WHERE ids.project_id IS NOT NULL
"""

QUOTA_ROW_CONFLICTS_SQL = """
WITH r AS (
  SELECT 'cinder' AS service, project_id, resource, id, hard_limit
  FROM cinder_quotas WHERE deleted = false
  UNION ALL
  SELECT 'nova', project_id, resource, id, hard_limit FROM nova_quotas)
SELECT service, project_id, resource, count(*) AS rows, max(id) AS winner_id,
       min(id) AS smallest_id, count(DISTINCT coalesce(hard_limit, 0)) > 1 AS limits_differ
FROM r GROUP BY service, project_id, resource HAVING count(*) >= 2
"""

PROJECT_TREE_ROLLUP_SQL = """
WITH RECURSIVE p AS (
  SELECT id, parent_id FROM keystone_project WHERE is_domain = false),
edge AS (
  SELECT c.id, c.parent_id AS parent FROM p c JOIN p par ON par.id = c.parent_id
  WHERE c.parent_id <> c.id),
own AS (
  SELECT p.id, count(i.id) AS n, coalesce(sum(coalesce(i.vcpus, 0)), 0) AS v
  FROM p LEFT JOIN nova_instances i ON i.project_id = p.id AND i.deleted = 0
  GROUP BY p.id),
up(id, anc, steps) AS (
  SELECT id, parent, 1 FROM edge
  UNION
  SELECT up.id, e.parent, up.steps + 1 FROM up JOIN edge e ON e.id = up.anc
  WHERE up.steps <= (SELECT count(*) FROM p)),
reach AS (SELECT DISTINCT id, anc FROM up),
cyc AS (SELECT DISTINCT id FROM reach WHERE id = anc),
depth AS (
  SELECT p.id,
         CASE WHEN EXISTS (SELECT 1 FROM reach r JOIN cyc ON cyc.id = r.anc WHERE r.id = p.id)
                   OR p.id IN (SELECT id FROM cyc) THEN NULL
              ELSE (SELECT count(*) FROM reach r WHERE r.id = p.id) END AS depth
  FROM p),
tot AS (
  SELECT r.anc AS id, sum(o.n) AS n, sum(o.v) AS v
  FROM reach r JOIN own o ON o.id = r.id
  WHERE r.anc NOT IN (SELECT id FROM cyc) AND r.id <> r.anc
  GROUP BY r.anc)
SELECT o.id AS project_id, CAST(d.depth AS INTEGER) AS depth,
       CAST(o.n AS BIGINT) AS own_instances, CAST(o.v AS BIGINT) AS own_vcpus,
       CAST(o.n + coalesce(t.n, 0) AS BIGINT) AS total_instances,
       CAST(o.v + coalesce(t.v, 0) AS BIGINT) AS total_vcpus
FROM own o JOIN depth d ON d.id = o.id LEFT JOIN tot t ON t.id = o.id
"""


HYPERVISOR_OVERCOMMIT_SQL = """
WITH placed AS (
  SELECT host, count(*) AS instances, sum(coalesce(vcpus, 0)) AS iv,
         sum(coalesce(memory_mb, 0)) AS im
  FROM nova_instances WHERE deleted = 0 AND host IS NOT NULL GROUP BY host),
n AS (
  SELECT c.*, coalesce(c.vcpus, 0) * coalesce(c.cpu_allocation_ratio, 1.0) AS ve,
         coalesce(c.memory_mb, 0) * coalesce(c.ram_allocation_ratio, 1.0) AS me,
         coalesce(c.local_gb, 0) * coalesce(c.disk_allocation_ratio, 1.0) AS de
  FROM nova_compute_nodes c WHERE c.deleted = 0)
SELECT n.id, n.host, n.hypervisor_type, n.vcpus, n.vcpus_used, n.ve AS vcpus_effective,
       n.memory_mb, n.memory_mb_used, n.me AS memory_mb_effective,
       n.local_gb, n.local_gb_used, n.de AS local_gb_effective,
       CAST(coalesce(p.instances, 0) AS BIGINT) AS instances,
       CAST(coalesce(p.iv, 0) AS BIGINT) AS instance_vcpus,
       CAST(coalesce(p.im, 0) AS BIGINT) AS instance_memory_mb,
       coalesce(n.vcpus_used > n.ve OR n.memory_mb_used > n.me OR n.local_gb_used > n.de, false)
         AS overcommitted
FROM n LEFT JOIN placed p ON p.host = n.host
"""

STALE_QUOTA_ROWS_SQL = """
WITH r AS (
  SELECT 'cinder' AS service, id AS quota_id, project_id, resource, hard_limit
  FROM cinder_quotas WHERE deleted = false
  UNION ALL
  SELECT 'nova', id, project_id, resource, hard_limit FROM nova_quotas)
SELECT service, quota_id, project_id, resource, hard_limit,
       CASE WHEN project_id IS NULL THEN 'null_project' ELSE 'unknown_project' END AS reason
FROM r
WHERE project_id IS NULL
   OR project_id NOT IN (SELECT id FROM keystone_project WHERE is_domain = false)
"""

ABANDONED_PROJECT_RESOURCES_SQL = """
WITH r AS (SELECT 'server' AS kind, uuid AS resource_id, project_id FROM nova_instances WHERE deleted = 0
  UNION ALL SELECT 'volume', id, project_id FROM cinder_volumes WHERE NOT deleted
  UNION ALL SELECT 'router', id, project_id FROM neutron_routers
  UNION ALL SELECT 'subnet', id, project_id FROM neutron_subnets
  UNION ALL SELECT 'port', id, project_id FROM neutron_ports)
SELECT r.*, CASE WHEN project_id IN (SELECT id FROM keystone_project WHERE NOT is_domain) THEN 'disabled' ELSE 'missing' END AS reason
FROM r WHERE project_id <> '' AND project_id NOT IN (SELECT id FROM keystone_project WHERE NOT is_domain AND enabled)
"""

# Each hypervisor against every server, volume and other hypervisor. Takes the public addresses
# as the table expression ``r``.
HOST_FAILURE_IMPACT_SQL = """
WITH r AS ({addresses}),
s AS (SELECT * FROM nova_instances WHERE deleted = 0 AND host <> ''),
z AS (SELECT host, availability_zone AS zone FROM (SELECT host, availability_zone, count(*) AS n FROM s
      WHERE availability_zone IS NOT NULL GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY host ORDER BY n DESC, availability_zone) = 1),
n AS (SELECT c.*, coalesce(z.zone, '') AS zone,
             greatest(vcpus * coalesce(cpu_allocation_ratio, 1)::DOUBLE - vcpus_used, 0) AS free_c,
             greatest(memory_mb * coalesce(ram_allocation_ratio, 1)::DOUBLE - memory_mb_used, 0) AS free_m
      FROM nova_compute_nodes c LEFT JOIN z USING (host) WHERE deleted = 0),
o AS (SELECT n.id AS node_id, n.host, n.zone, n.hypervisor_type,
  (SELECT count(*) FROM s WHERE s.host = n.host) AS servers,
  (SELECT count(DISTINCT project_id) FROM s WHERE s.host = n.host) AS projects,
  (SELECT coalesce(sum(vcpus), 0)::BIGINT FROM s WHERE s.host = n.host) AS vcpus,
  (SELECT coalesce(sum(memory_mb), 0)::BIGINT FROM s WHERE s.host = n.host) AS memory_mb,
  (SELECT count(DISTINCT v.id) FROM cinder_volumes v JOIN s ON s.uuid = v.instance_uuid WHERE NOT v.deleted AND s.host = n.host) AS volumes,
  (SELECT count(DISTINCT (subnet_id, ip_address)) FROM r JOIN s ON s.uuid = r.server_id WHERE s.host = n.host) AS public_addresses,
  (SELECT coalesce(sum(free_c), 0) FROM n m WHERE m.id <> n.id AND m.zone = n.zone AND m.hypervisor_type = n.hypervisor_type) AS spare_vcpus,
  (SELECT coalesce(sum(free_m), 0) FROM n m WHERE m.id <> n.id AND m.zone = n.zone AND m.hypervisor_type = n.hypervisor_type) AS spare_memory_mb
  FROM n)
SELECT *, vcpus <= spare_vcpus AND memory_mb <= spare_memory_mb AS absorbable FROM o
"""
