"""Identity metrics: domains, projects, users, regions and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import bool_text, text
from ..operators.projects import ROOT_DOMAIN, project_dimension
from ..operators.samples import MetricSet, count_family
from ..sources.catalog import Catalog

SUBSYSTEM = "identity"


def domains(project: DataFrame) -> DataFrame:
    """Domain rows: ``is_domain`` true, the root sentinel excluded."""
    return project.filter((F.col("is_domain") == F.lit(True)) & (F.col("id") != F.lit(ROOT_DOMAIN)))


def domain_metrics(catalog: Catalog) -> MetricSet:
    """``domain_info`` per domain (value 1) and the ``domains`` count."""
    dom = domains(catalog["keystone_project"]).select(
        "id", text("name").alias("name"), text("description").alias("description"),
        bool_text("enabled").alias("enabled"))
    ms = MetricSet(SUBSYSTEM, columns=("id", "name", "description", "enabled"))
    ms.add("domain_info", dom.withColumn("value", F.lit(1.0)),
           ("id", "name", "description", "enabled"))
    ms.add("domains", count_family(dom))
    return ms


def project_tags(catalog: Catalog) -> DataFrame | None:
    """Comma-joined, text-sorted tags per project, or None without a tag table."""
    tags = catalog.get("keystone_project_tag")
    if tags is None:
        return None
    return (tags.groupBy("project_id")
            .agg(F.array_join(F.array_sort(F.collect_list("name")), ",").alias("tags")))


def project_metrics(catalog: Catalog) -> MetricSet:
    """``project_info`` per non-domain project (value 1) and the ``projects`` count."""
    project = catalog["keystone_project"].filter(F.col("is_domain") == F.lit(False))
    tags = project_tags(catalog)
    if tags is not None:
        project = project.join(tags, project["id"] == tags["project_id"], "left").drop("project_id")
    else:
        project = project.withColumn("tags", F.lit(""))
    labels = ("description", "domain_id", "enabled", "id", "is_domain", "name", "parent_id", "tags")
    info = project.select(
        text("description").alias("description"), text("domain_id").alias("domain_id"),
        bool_text("enabled").alias("enabled"), "id", bool_text("is_domain").alias("is_domain"),
        text("name").alias("name"), text("parent_id").alias("parent_id"),
        text("tags").alias("tags"), F.lit(1.0).alias("value"))
    ms = MetricSet(SUBSYSTEM, columns=labels)
    ms.add("project_info", info, labels)
    ms.add("projects", count_family(info))
    return ms


def identity_counts(catalog: Catalog) -> MetricSet:
    """``users``, ``regions`` and ``groups``: row counts, disabled users included."""
    ms = MetricSet(SUBSYSTEM)
    for family, table in (("users", "keystone_user"), ("regions", "keystone_region"),
                          ("groups", "keystone_group")):
        ms.add(family, count_family(catalog[table]))
    return ms


def dimension(catalog: Catalog) -> DataFrame | None:
    """The project lookup, built once per catalog; None without the project table."""
    if catalog.get("keystone_project") is None:
        return None
    return catalog.view("keystone_project_dimension",
                        lambda c: project_dimension(c["keystone_project"]))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the identity jobs return, over the dump tables
# registered as views under their own names. Tests run them in DuckDB.

PROJECT_DIMENSION_SQL = """
SELECT id, name, coalesce(description, '') AS description, coalesce(enabled, false) AS enabled,
       domain_id, coalesce(parent_id, '') AS parent_id
FROM keystone_project WHERE is_domain = false
"""

DOMAIN_METRICS_SQL = """
WITH d AS (SELECT * FROM keystone_project
           WHERE is_domain AND id <> '<<keystone.domain.root>>')
SELECT 'domain_info' AS metric, id, name, coalesce(description, '') AS description,
       CASE WHEN coalesce(enabled, false) THEN 'true' ELSE 'false' END AS enabled,
       1.0 AS value
FROM d
UNION ALL
SELECT 'domains', '', '', '', '', CAST(count(*) AS DOUBLE) FROM d
"""
