"""Each report against a plain SQL statement of the same result, run in DuckDB.

The statements are written in the straightforward join-then-group shape, so they
check the Spark plans' rewrites (pre-aggregation, semi and anti joins, one row per
key). Both run over the whole tables of the small scale and of the odd copy, which
carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cloudgauge import queries as q
from cloudgauge.plans import  neutron
from cloudgauge.sources import catalog

from oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orphan_compute_ports(spark, data_dir, scale):
    dump_dir = os.path.join(data_dir, scale)
    got = q.orphan_compute_ports(spark, dump_dir).select("port_id", "ips")
    assert_same_rows(got, dump_dir, neutron.ORPHAN_COMPUTE_PORTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_floating_ips_from_ports(spark, data_dir, scale):
    dump_dir = os.path.join(data_dir, scale)
    assert assert_same_rows(neutron.floating_ips(catalog.load_dumps(spark, dump_dir)), dump_dir, neutron.FLOATING_IPS_SQL) > 0
