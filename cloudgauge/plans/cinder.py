"""Block storage metrics and reports: volumes, snapshots, agents and quotas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.status import VOLUME_STATUSES, status_code
from ..operators.common import bool_text, int_text, latest_per_key, live_flag, text
from ..operators.histogram import status_counts, status_histogram
from ..operators.projects import resolve_tenants
from ..operators.samples import MetricSet
from ..sources.catalog import Catalog, MissingTable
from . import keystone

SUBSYSTEM = "cinder"

# Storage quota defaults when a tenant has no row: total and backup gigabytes.
DEFAULT_GIGABYTES = 1000
DEFAULT_BACKUP_GIGABYTES = 1000
# Per volume type gigabytes without a row: unlimited.
DEFAULT_TYPE_GIGABYTES = -1

# Heartbeat age (seconds) up to which a storage agent counts as alive.
AGENT_ALIVE_SECONDS = 60


# ---------------------------------------------------------------- quotas

def _build_quota_usage_rows(catalog: Catalog) -> DataFrame:
    """Live quota rows left-joined to live usage rows on (project_id, resource).

    A quota row with two matching usage rows appears twice. NULL project ids never
    match. The usage id is kept so that jobs can pick one usage row deterministically.
    """
    quotas = live_flag(catalog["cinder_quotas"]).select(
        F.col("id").alias("quota_id"), "project_id", "resource", "hard_limit")
    usages = live_flag(catalog["cinder_quota_usages"]).select(
        F.col("id").alias("usage_id"), F.col("project_id").alias("__up"),
        F.col("resource").alias("__ur"), "in_use")
    joined = quotas.join(usages, (quotas["project_id"] == usages["__up"])
                         & (quotas["resource"] == usages["__ur"]), "left")
    return joined.select("quota_id", "project_id", "resource", "hard_limit", "usage_id",
                         F.coalesce("in_use", F.lit(0)).alias("in_use"))


def quota_usage_rows(catalog: Catalog) -> DataFrame:
    """Shared view of :func:`_build_quota_usage_rows`, built once per catalog."""
    return catalog.view("cinder_quota_usage_rows", _build_quota_usage_rows)


def all_quotas(catalog: Catalog) -> DataFrame:
    """Every live quota row with its in-use amount (0 without a live usage row)."""
    return quota_usage_rows(catalog).drop("usage_id")


def is_gigabyte_resource(resource: Column) -> Column:
    """Total, backup or per-type gigabyte quota resource, compared ignoring case."""
    low = F.lower(resource)
    return low.isin("gigabytes", "backup_gigabytes") | low.startswith("gigabytes_")


def quota_limits(catalog: Catalog) -> DataFrame:
    """Live gigabyte quota rows (total, backup and per type) with their in-use amounts."""
    return all_quotas(catalog).filter(is_gigabyte_resource(F.col("resource")))


def limit_metrics(catalog: Catalog) -> MetricSet:
    """Max and used volume and backup gigabytes per tenant.

    Tenants are the known projects plus every project of a gigabyte quota row (a NULL
    project is the tenant with an empty id). The quota row with the largest id wins,
    then the usage row with the largest id; a NULL limit reads as 0. Without a row the
    maximum is 1000 and the use 0.
    """
    rows = quota_usage_rows(catalog).filter(is_gigabyte_resource(F.col("resource")))
    rows = rows.withColumn("tenant_id", F.coalesce("project_id", F.lit("")))
    picked = (rows.filter(F.col("resource").isin("gigabytes", "backup_gigabytes"))
              .groupBy("tenant_id", "resource")
              .agg(F.max_by(F.struct(F.coalesce("hard_limit", F.lit(0)).alias("limit"),
                                     F.col("in_use").alias("used"),
                                     F.col("usage_id").isNotNull().alias("has_usage")),
                            F.struct("quota_id", "usage_id")).alias("w")))
    per_tenant = picked.groupBy("tenant_id").agg(
        F.max(F.when(F.col("resource") == "gigabytes", F.col("w.limit"))).alias("vol_max"),
        F.max(F.when((F.col("resource") == "gigabytes") & F.col("w.has_usage"),
                     F.col("w.used"))).alias("vol_used"),
        F.max(F.when(F.col("resource") == "backup_gigabytes", F.col("w.limit"))).alias("bak_max"),
        F.max(F.when((F.col("resource") == "backup_gigabytes") & F.col("w.has_usage"),
                     F.col("w.used"))).alias("bak_used"))
    dim = keystone.dimension(catalog)
    # Tenants come from the quota rows alone; joining usages would only repeat them.
    tenants = (live_flag(catalog["cinder_quotas"]).filter(is_gigabyte_resource(F.col("resource")))
               .select(F.coalesce("project_id", F.lit("")).alias("tenant_id")))
    if dim is not None:
        tenants = tenants.unionByName(dim.select(F.col("id").alias("tenant_id")))
    tenants = tenants.distinct()
    grid = tenants.join(per_tenant, "tenant_id", "left")
    grid = resolve_tenants(grid, "tenant_id", dim)

    def v(c: Column) -> Column:
        return c.cast("double")

    long = grid.select("tenant", "tenant_id", F.inline(F.array(
        F.struct(F.lit("limits_volume_max_gb").alias("family"),
                 v(F.coalesce("vol_max", F.lit(DEFAULT_GIGABYTES))).alias("value")),
        F.struct(F.lit("limits_volume_used_gb").alias("family"),
                 v(F.coalesce("vol_used", F.lit(0))).alias("value")),
        F.struct(F.lit("limits_backup_max_gb").alias("family"),
                 v(F.coalesce("bak_max", F.lit(DEFAULT_BACKUP_GIGABYTES))).alias("value")),
        F.struct(F.lit("limits_backup_used_gb").alias("family"),
                 v(F.coalesce("bak_used", F.lit(0))).alias("value")),
    )))
    labels = ("tenant", "tenant_id")
    return MetricSet(SUBSYSTEM, columns=labels).add_many(
        long, "family", labels, ("limits_volume_max_gb", "limits_volume_used_gb",
                                 "limits_backup_max_gb", "limits_backup_used_gb"))


def live_volume_types(catalog: Catalog) -> DataFrame:
    """Names of live volume types.

    From the volume type table when it is loaded; otherwise the type names that the
    per-type gigabyte quota rows (``gigabytes_<name>``) mention.
    """
    types = catalog.get("cinder_volume_types")
    if types is not None:
        return live_flag(types).select(F.col("name").alias("volume_type")).filter(
            F.col("volume_type").isNotNull()).distinct()
    quotas = live_flag(catalog["cinder_quotas"])
    return (quotas.filter(F.col("resource").startswith("gigabytes_"))
            .select(F.substr(F.col("resource"), F.lit(11)).alias("volume_type"))
            .distinct())


def volume_type_quota_metrics(catalog: Catalog) -> MetricSet:
    """``volume_type_quota_gigabytes`` per tenant and live volume type, -1 when unset.

    The list of volume types is a small configuration table; it is gathered into one
    array by a scalar subquery and exploded per tenant, so no join without keys is
    planned. For a repeated (project, type) quota row the smallest id wins.
    """
    # Usage rows play no part here: limits and tenants come from the quota rows alone.
    rows = (live_flag(catalog["cinder_quotas"]).filter(is_gigabyte_resource(F.col("resource")))
            .select(F.col("id").alias("quota_id"), "resource", "hard_limit",
                    F.coalesce("project_id", F.lit("")).alias("tenant_id")))
    first = (rows.filter(F.col("resource").startswith("gigabytes_"))
             .groupBy("tenant_id", "resource")
             .agg(F.min_by(F.coalesce("hard_limit", F.lit(0)), F.col("quota_id")).alias("limit")))
    dim = keystone.dimension(catalog)
    tenants = rows.select("tenant_id")
    if dim is not None:
        tenants = tenants.unionByName(dim.select(F.col("id").alias("tenant_id")))
    tenants = tenants.distinct()
    type_list = live_volume_types(catalog).agg(F.array_sort(F.collect_set("volume_type"))).scalar()
    grid = tenants.select("tenant_id", F.explode(type_list).alias("volume_type"))
    grid = grid.withColumn("resource", F.concat(F.lit("gigabytes_"), F.col("volume_type")))
    grid = grid.join(first, ["tenant_id", "resource"], "left")
    grid = resolve_tenants(grid, "tenant_id", dim)
    frame = grid.select("tenant", "tenant_id", "volume_type",
                        F.coalesce("limit", F.lit(DEFAULT_TYPE_GIGABYTES)).cast("double")
                        .alias("value"))
    labels = ("tenant", "tenant_id", "volume_type")
    return MetricSet(SUBSYSTEM).add("volume_type_quota_gigabytes", frame, labels)


# ---------------------------------------------------------------- volumes

def _build_volume_inventory(catalog: Catalog) -> DataFrame:
    """Live volumes with type name and attached server, one row per attachment.

    With a volume type table the type name comes from it (deleted types included);
    otherwise the type id is reported. With an attachment table each live attachment
    gives a row; otherwise the volume's own ``instance_uuid`` is the server.
    """
    vols = live_flag(catalog["cinder_volumes"])
    types = catalog.get("cinder_volume_types")
    if types is not None:
        t = types.select(F.col("id").alias("__tid"), F.col("name").alias("volume_type"))
        vols = vols.join(t, vols["volume_type_id"] == t["__tid"], "left").drop("__tid")
    else:
        vols = vols.withColumn("volume_type", F.col("volume_type_id"))
    attachments = catalog.get("cinder_volume_attachment")
    if attachments is not None:
        a = live_flag(attachments).select(F.col("volume_id").alias("__vid"),
                                          F.col("instance_uuid").alias("server_id"))
        vols = vols.join(a, vols["id"] == a["__vid"], "left").drop("__vid")
    else:
        vols = vols.withColumn("server_id", F.col("instance_uuid"))
    return vols.select("id", F.col("display_name").alias("name"), "size", "status",
                       "availability_zone", "bootable", "project_id", "user_id", "volume_type",
                       "server_id")


def volume_inventory(catalog: Catalog) -> DataFrame:
    """Shared view of :func:`_build_volume_inventory`, built once per catalog."""
    return catalog.view("cinder_volume_inventory", _build_volume_inventory)


def volume_gb_metrics(catalog: Catalog) -> MetricSet:
    """``volume_gb`` per live volume row: its size in GB."""
    inv = volume_inventory(catalog)
    return MetricSet(SUBSYSTEM).add_rows("volume_gb", inv, {
        "id": F.col("id"), "name": text("name"), "status": text("status"),
        "availability_zone": text("availability_zone"), "bootable": bool_text("bootable"),
        "tenant_id": text("project_id"), "user_id": text("user_id"), "volume_type": text("volume_type"),
        "server_id": text("server_id")}, F.coalesce("size", F.lit(0)))


def volume_status_metrics(catalog: Catalog) -> MetricSet:
    """``volume_status`` per live volume row: the code of its status."""
    inv = volume_inventory(catalog)
    return MetricSet(SUBSYSTEM).add_rows("volume_status", inv, {
        "id": F.col("id"), "name": text("name"), "status": text("status"), "bootable": bool_text("bootable"),
        "tenant_id": text("project_id"), "size": int_text("size"), "volume_type": text("volume_type"),
        "server_id": text("server_id")}, status_code(F.col("status"), VOLUME_STATUSES))


def volume_count_metrics(catalog: Catalog) -> MetricSet:
    """``volumes``: number of live volume rows (joined rows when attachments repeat).

    Summed from the counts per status, whose one pass also gives the histogram in a snapshot.
    """
    total = status_counts(volume_inventory(catalog), "status").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("value"))
    return MetricSet(SUBSYSTEM).add("volumes", total)


def volume_status_count_metrics(catalog: Catalog) -> MetricSet:
    """``volume_status_counter``: live volumes per status, open to unknown statuses."""
    counts = status_histogram(volume_inventory(catalog), "status", VOLUME_STATUSES,
                              keep_unknown=True)
    return MetricSet(SUBSYSTEM).add("volume_status_counter", counts, ("status",))


def snapshot_count(catalog: Catalog) -> DataFrame:
    """One row: the number of live snapshots."""
    return live_flag(catalog["cinder_snapshots"]).agg(F.count(F.lit(1)).alias("count"))


def snapshot_metrics(catalog: Catalog) -> MetricSet:
    """``snapshots``: number of live snapshots."""
    return MetricSet(SUBSYSTEM).add(
        "snapshots", snapshot_count(catalog).select(F.col("count").cast("double").alias("value")))


def agents(catalog: Catalog, as_of: Column) -> DataFrame:
    """Live storage agents with admin state and liveness (heartbeat at most 60 s old)."""
    svc = live_flag(catalog["cinder_services"])
    age = F.timestamp_diff("SECOND", F.col("updated_at"), as_of)
    return svc.select(
        "uuid", "host", F.col("binary").alias("service"),
        F.when(F.col("disabled") == F.lit(True), F.lit("disabled")).otherwise(F.lit("enabled"))
        .alias("admin_state"),
        F.col("availability_zone").alias("zone"), "disabled_reason",
        F.when(age <= AGENT_ALIVE_SECONDS, F.lit(1)).otherwise(F.lit(0)).alias("state"))


def agent_metrics(catalog: Catalog, as_of: Column) -> MetricSet:
    """``agent_state`` per storage agent: 1 when its heartbeat is recent; disabled ones too."""
    a = agents(catalog, as_of)
    labels = ("uuid", "hostname", "service", "adminState", "zone", "disabledReason")
    frame = a.select(text("uuid").alias("uuid"), text("host").alias("hostname"),
                     text("service").alias("service"), F.col("admin_state").alias("adminState"),
                     text("zone").alias("zone"), text("disabled_reason").alias("disabledReason"),
                     F.col("state").cast("double").alias("value"))
    return MetricSet(SUBSYSTEM, columns=labels).add("agent_state", frame, labels)


# ---------------------------------------------------------------- reports

def volume_capacity_by_type(catalog: Catalog) -> DataFrame:
    """Per volume type and zone: live volumes, provisioned GB, attached and bootable."""
    vols = live_flag(catalog["cinder_volumes"])
    return vols.groupBy("volume_type_id", "availability_zone").agg(
        F.count(F.lit(1)).alias("volumes"),
        F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("gigabytes"),
        F.count_if(F.col("instance_uuid").isNotNull() & (F.col("instance_uuid") != ""))
        .cast("bigint").alias("attached"),
        F.count_if(F.col("bootable") == F.lit(True)).cast("bigint").alias("bootable"))


def volume_type_usage(catalog: Catalog) -> DataFrame:
    """Per project and volume type: live volumes and gigabytes against the type's quota.

    Volumes are summed by type id before the types' names join. A quota counts even if its type
    does not exist or has no volumes; -1 stands for no quota.
    """
    keys = ["project_id", "volume_type"]
    types = catalog["cinder_volume_types"].select(F.col("id").alias("volume_type_id"), F.col("name").alias("volume_type"))
    held = (live_flag(catalog["cinder_volumes"]).where("project_id is not null").groupBy("project_id", "volume_type_id")
            .agg(F.count(F.lit(1)).alias("volumes"), F.sum(F.coalesce("size", F.lit(0))).alias("volume_gb"))
            .join(types, "volume_type_id", "left").groupBy(*keys)
            .agg(F.sum("volumes").alias("volumes"), F.sum("volume_gb").alias("volume_gb")))
    limits = live_flag(catalog["cinder_quotas"]).where("project_id is not null and resource like 'gigabytes\\__%'").select(
        "project_id", F.expr("substring(resource, 11)").alias("volume_type"), "id", F.coalesce("hard_limit", F.lit(0)).alias("quota_gb"))
    limits = latest_per_key(limits, keys, "id", ["quota_gb"], largest=False).drop("id")
    rows = held.join(limits, keys, "full").select(
        *keys, *(F.coalesce(name, F.lit(empty)).cast("bigint").alias(name)
                 for name, empty in (("volumes", 0), ("volume_gb", 0), ("quota_gb", -1))))
    return rows.withColumn("over", F.expr("quota_gb <> -1 and volume_gb > quota_gb"))


def orphan_volume_attachments(catalog: Catalog) -> DataFrame:
    """Live volumes attached to a server that is not a live instance.

    ``instance_state`` is ``deleted`` when the uuid only belongs to deleted instances,
    else ``missing``. Instances are reduced to one row per uuid before the join.
    """
    vols = live_flag(catalog["cinder_volumes"]).filter(
        F.col("instance_uuid").isNotNull() & (F.col("instance_uuid") != ""))
    inst = (catalog["nova_instances"].groupBy("uuid")
            .agg(F.max(F.col("deleted") == 0).alias("__live")))
    joined = vols.join(inst, vols["instance_uuid"] == inst["uuid"], "left")
    return joined.filter(~F.coalesce(F.col("__live"), F.lit(False))).select(
        F.col("id").alias("volume_id"), "project_id", "size", "status", "instance_uuid",
        F.when(F.col("uuid").isNotNull(), F.lit("deleted")).otherwise(F.lit("missing"))
        .alias("instance_state"))


def storage_quota_headroom(catalog: Catalog) -> DataFrame:
    """Per known project: gigabyte quota, recorded use, actual live volume GB, drift.

    The limit is the live ``gigabytes`` quota row with the largest id (a NULL limit
    reads as 0; without a row the default of 1000 applies). The recorded use is the
    live usage row with the largest id, 0 without one. The actual use sums the sizes
    of the project's live volumes. ``drift`` (recorded minus actual) shows usage
    records that went stale; ``over`` flags projects whose volumes exceed a finite
    limit. Every input is reduced to one row per project before the joins.
    """
    dim = keystone.dimension(catalog)
    if dim is None:
        raise MissingTable("keystone_project")
    quotas = live_flag(catalog["cinder_quotas"]).filter(F.col("resource") == "gigabytes")
    limits = quotas.groupBy("project_id").agg(
        F.max_by(F.coalesce("hard_limit", F.lit(0)), F.col("id")).cast("bigint").alias("quota"))
    usages = live_flag(catalog["cinder_quota_usages"]).filter(F.col("resource") == "gigabytes")
    recorded = usages.groupBy("project_id").agg(
        F.max_by("in_use", F.col("id")).cast("bigint").alias("recorded"))
    volumes = live_flag(catalog["cinder_volumes"]).groupBy("project_id").agg(
        F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("actual"),
        F.count(F.lit(1)).alias("volumes"))
    out = (dim.select(F.col("id").alias("project_id"), F.col("name").alias("tenant"))
           .join(limits, "project_id", "left").join(recorded, "project_id", "left")
           .join(volumes, "project_id", "left"))
    limit = F.coalesce(F.col("quota"), F.lit(DEFAULT_GIGABYTES).cast("bigint"))
    actual = F.coalesce(F.col("actual"), F.lit(0).cast("bigint"))
    used = F.coalesce(F.col("recorded"), F.lit(0).cast("bigint"))
    return out.select(
        "project_id", "tenant", limit.alias("quota_limit"), used.alias("recorded_in_use"),
        actual.alias("actual_gb"), F.coalesce("volumes", F.lit(0)).cast("bigint").alias("volumes"),
        (used - actual).alias("drift"),
        F.when(limit == -1, F.lit(None).cast("bigint")).otherwise(limit - actual).alias("remaining"),
        ((limit != -1) & (actual > limit)).alias("over"))


def volume_state_mismatch(catalog: Catalog) -> DataFrame:
    """Live volumes whose status contradicts their attachment, for operators to repair.

    ``in_use_unattached``: the status is in-use (ignoring case) but no server is named;
    ``available_attached``: the status is available but a server is named. A NULL
    or empty server id means no server. One pass over the volumes, no shuffle.
    """
    vols = live_flag(catalog["cinder_volumes"])
    status = F.lower(F.coalesce("status", F.lit("")))
    attached = F.coalesce(F.col("instance_uuid"), F.lit("")) != ""
    reason = (F.when((status == "in-use") & ~attached, F.lit("in_use_unattached"))
              .when((status == "available") & attached, F.lit("available_attached")))
    return (vols.select(F.col("id").alias("volume_id"), "project_id", "status", "instance_uuid",
                        "size", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the block storage reports return, over the dump
# tables registered as views under their own names. Tests run them in DuckDB.

VOLUME_COUNT_SQL = """
SELECT CAST(count(*) AS DOUBLE) AS value FROM cinder_volumes WHERE deleted = false
"""

VOLUME_STATUS_COUNTS_SQL = """
WITH known(status) AS (VALUES ('creating'), ('available'), ('reserved'), ('attaching'),
  ('detaching'), ('in-use'), ('maintenance'), ('deleting'), ('awaiting-transfer'), ('error'),
  ('error_deleting'), ('backing-up'), ('restoring-backup'), ('error_backing-up'),
  ('error_restoring'), ('error_extending'), ('downloading'), ('uploading'), ('retyping'),
  ('extending')),
seen AS (SELECT coalesce(status, '') AS status, count(*) AS n
         FROM cinder_volumes WHERE deleted = false GROUP BY 1)
SELECT coalesce(k.status, s.status) AS status, CAST(coalesce(s.n, 0) AS DOUBLE) AS value
FROM known k FULL OUTER JOIN seen s ON k.status = s.status
"""

ALL_QUOTAS_SQL = """
SELECT q.id AS quota_id, q.project_id, q.resource, q.hard_limit,
       coalesce(u.in_use, 0) AS in_use
FROM cinder_quotas q
LEFT JOIN cinder_quota_usages u
  ON u.project_id = q.project_id AND u.resource = q.resource AND u.deleted = false
WHERE q.deleted = false
"""

QUOTA_LIMITS_SQL = """
SELECT q.id AS quota_id, q.project_id, q.resource, q.hard_limit,
       coalesce(u.in_use, 0) AS in_use
FROM cinder_quotas q
LEFT JOIN cinder_quota_usages u
  ON u.project_id = q.project_id AND u.resource = q.resource AND u.deleted = false
WHERE q.deleted = false
  AND (lower(q.resource) IN ('gigabytes', 'backup_gigabytes')
       OR starts_with(lower(q.resource), 'gigabytes_'))
"""

VOLUME_CAPACITY_BY_TYPE_SQL = """
SELECT volume_type_id, availability_zone,
       count(*) AS volumes,
       CAST(sum(coalesce(size, 0)) AS BIGINT) AS gigabytes,
       count(*) FILTER (WHERE instance_uuid IS NOT NULL AND instance_uuid <> '') AS attached,
       count(*) FILTER (WHERE bootable) AS bootable
FROM cinder_volumes WHERE deleted = false
GROUP BY volume_type_id, availability_zone
"""

ORPHAN_VOLUME_ATTACHMENTS_SQL = """
SELECT v.id AS volume_id, v.project_id, v.size, v.status, v.instance_uuid,
       CASE WHEN EXISTS (SELECT 1 FROM nova_instances i WHERE i.uuid = v.instance_uuid)
            THEN 'deleted' ELSE 'missing' END AS instance_state
FROM cinder_volumes v
WHERE v.deleted = false AND v.instance_uuid IS NOT NULL AND v.instance_uuid <> ''
  AND NOT EXISTS (SELECT 1 FROM nova_instances i
                  WHERE i.uuid = v.instance_uuid AND i.deleted = 0)
"""

LIMIT_METRICS_SQL = """
WITH dim AS (SELECT id, name FROM keystone_project
             WHERE is_domain = false AND id <> '<<keystone.domain.root>>'),
q AS (SELECT * FROM cinder_quotas WHERE deleted = false),
u AS (SELECT * FROM cinder_quota_usages WHERE deleted = false),
tenants AS (
  SELECT id AS tenant_id FROM dim
  UNION
  SELECT coalesce(project_id, '') FROM q
  WHERE lower(resource) IN ('gigabytes', 'backup_gigabytes')
     OR starts_with(lower(resource), 'gigabytes_')),
res(resource, max_metric, used_metric) AS (VALUES
  ('gigabytes', 'limits_volume_max_gb', 'limits_volume_used_gb'),
  ('backup_gigabytes', 'limits_backup_max_gb', 'limits_backup_used_gb')),
winner AS (
  SELECT coalesce(project_id, '') AS tenant_id, project_id, resource, id, hard_limit FROM (
    SELECT q.*, row_number() OVER (PARTITION BY project_id, resource ORDER BY id DESC) AS rn
    FROM q) WHERE rn = 1),
usage AS (
  SELECT w.tenant_id, w.resource, u.in_use FROM winner w
  JOIN (SELECT u.*, row_number() OVER (PARTITION BY project_id, resource ORDER BY id DESC) AS rn
        FROM u) u
    ON u.project_id = w.project_id AND u.resource = w.resource AND u.rn = 1),
grid AS (SELECT t.tenant_id, r.* FROM tenants t CROSS JOIN res r)
SELECT g.max_metric AS metric, coalesce(d.name, g.tenant_id) AS tenant, g.tenant_id,
       CAST(CASE WHEN w.id IS NULL THEN 1000 ELSE coalesce(w.hard_limit, 0) END AS DOUBLE) AS value
FROM grid g LEFT JOIN winner w ON w.tenant_id = g.tenant_id AND w.resource = g.resource
LEFT JOIN dim d ON d.id = g.tenant_id
UNION ALL
SELECT g.used_metric, coalesce(d.name, g.tenant_id), g.tenant_id,
       CAST(coalesce(x.in_use, 0) AS DOUBLE)
FROM grid g LEFT JOIN usage x ON x.tenant_id = g.tenant_id AND x.resource = g.resource
LEFT JOIN dim d ON d.id = g.tenant_id
"""

STORAGE_QUOTA_HEADROOM_SQL = """
WITH p AS (SELECT id, name FROM keystone_project WHERE is_domain = false),
q AS (SELECT project_id, hard_limit FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY id DESC) AS rn
        FROM cinder_quotas WHERE deleted = false AND resource = 'gigabytes') WHERE rn = 1),
u AS (SELECT project_id, in_use FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY id DESC) AS rn
        FROM cinder_quota_usages WHERE deleted = false AND resource = 'gigabytes') WHERE rn = 1),
v AS (SELECT project_id, sum(coalesce(size, 0)) AS actual, count(*) AS volumes
      FROM cinder_volumes WHERE deleted = false GROUP BY project_id),
g AS (
  SELECT p.id AS project_id, p.name AS tenant,
         CAST(CASE WHEN q.project_id IS NULL THEN 1000 ELSE coalesce(q.hard_limit, 0) END
              AS BIGINT) AS quota_limit,
         CAST(coalesce(u.in_use, 0) AS BIGINT) AS recorded_in_use,
         CAST(coalesce(v.actual, 0) AS BIGINT) AS actual_gb,
         CAST(coalesce(v.volumes, 0) AS BIGINT) AS volumes
  FROM p LEFT JOIN q ON q.project_id = p.id LEFT JOIN u ON u.project_id = p.id
  LEFT JOIN v ON v.project_id = p.id)
SELECT project_id, tenant, quota_limit, recorded_in_use, actual_gb, volumes,
       recorded_in_use - actual_gb AS drift,
       CASE WHEN quota_limit = -1 THEN NULL ELSE quota_limit - actual_gb END AS remaining,
       quota_limit <> -1 AND actual_gb > quota_limit AS over
FROM g
"""

VOLUME_STATE_MISMATCH_SQL = """
SELECT id AS volume_id, project_id, status, instance_uuid, size,
       CASE WHEN lower(coalesce(status, '')) = 'in-use' THEN 'in_use_unattached'
            ELSE 'available_attached' END AS reason
FROM cinder_volumes
WHERE deleted = false
  AND ((lower(coalesce(status, '')) = 'in-use' AND coalesce(instance_uuid, '') = '')
       OR (lower(coalesce(status, '')) = 'available' AND coalesce(instance_uuid, '') <> ''))
"""

VOLUME_TYPE_USAGE_SQL = """
WITH v AS (SELECT project_id, t.name AS volume_type, count(*) AS volumes, sum(coalesce(size, 0)) AS volume_gb
           FROM cinder_volumes v LEFT JOIN cinder_volume_types t ON t.id = v.volume_type_id
           WHERE NOT v.deleted AND project_id IS NOT NULL GROUP BY ALL),
q AS (SELECT project_id, resource[11:] AS volume_type, coalesce(hard_limit, 0) AS quota_gb FROM cinder_quotas
      WHERE NOT deleted AND project_id IS NOT NULL AND starts_with(resource, 'gigabytes_') AND len(resource) > 10
      QUALIFY row_number() OVER (PARTITION BY project_id, resource ORDER BY id) = 1)
SELECT project_id, volume_type, coalesce(volumes, 0)::BIGINT AS volumes, coalesce(volume_gb, 0)::BIGINT AS volume_gb,
       coalesce(quota_gb, -1)::BIGINT AS quota_gb, coalesce(quota_gb <> -1 AND volume_gb > quota_gb, false) AS over
FROM v FULL JOIN q USING (project_id, volume_type)
"""
