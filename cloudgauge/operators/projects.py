"""The project dimension and the lookup that names tenants.

A project id found in the dimension resolves to its name and domain; an id not
found resolves to the id itself as name and an empty domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT_DOMAIN = "<<keystone.domain.root>>"


def project_dimension(project: DataFrame) -> DataFrame:
    """Every non-domain project: id, name, description, enabled, domain_id, parent_id.

    Disabled projects stay; NULL text becomes empty and NULL ``enabled`` false.
    """
    return (project
            .filter((F.col("is_domain") == F.lit(False)) & (F.col("id") != F.lit(ROOT_DOMAIN)))
            .select(
                "id", "name",
                F.coalesce("description", F.lit("")).alias("description"),
                F.coalesce("enabled", F.lit(False)).alias("enabled"),
                "domain_id",
                F.coalesce("parent_id", F.lit("")).alias("parent_id")))


def resolve_tenants(df: DataFrame, id_col: str, dimension: DataFrame | None,
                    name_col: str = "tenant", domain_col: str = "domain_id") -> DataFrame:
    """Add the tenant name and domain of ``id_col``.

    The frame is expected to hold one row per tenant (or few), as the quota jobs do
    after aggregating; Spark picks broadcast or a shuffle join from the sizes.
    """
    if dimension is None:
        return df.withColumn(name_col, F.col(id_col)).withColumn(domain_col, F.lit(""))
    dim = dimension.select(F.col("id").alias("__pid"), F.col("name").alias("__pname"),
                           F.col("domain_id").alias("__pdomain"))
    out = df.join(dim, df[id_col] == dim["__pid"], "left")
    return (out.withColumn(name_col, F.coalesce(F.col("__pname"), F.col(id_col)))
            .withColumn(domain_col, F.coalesce(F.col("__pdomain"), F.lit("")))
            .drop("__pid", "__pname", "__pdomain"))
