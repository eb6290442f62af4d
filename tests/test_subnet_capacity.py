"""Per-subnet address capacity and use against a Python computation over the same dumps."""

from __future__ import annotations

import ipaddress
import os

import duckdb
import pytest

from cloudgauge import queries as q


def _size(first, last):
    try:
        if first != first.strip() or last != last.strip() or "%" in first + last:
            return 0
        a, b = ipaddress.ip_address(first), ipaddress.ip_address(last)
    except ValueError:
        return 0
    if a.version != b.version or int(b) < int(a):
        return 0
    return int(b) - int(a) + 1


def _expected(dump_dir):
    con = duckdb.connect()
    pools = con.execute(f"SELECT DISTINCT subnet_id, first_ip, last_ip FROM "
                        f"read_parquet('{dump_dir}/neutron_ipallocationpools.parquet') "
                        f"WHERE subnet_id IS NOT NULL").fetchall()
    used = dict(con.execute(f"SELECT subnet_id, count(DISTINCT ip_address) FROM "
                            f"read_parquet('{dump_dir}/neutron_ipallocations.parquet') "
                            f"GROUP BY subnet_id").fetchall())
    subnets = con.execute(f"SELECT id FROM read_parquet('{dump_dir}/neutron_subnets.parquet')"
                          ).fetchall()
    total = {}
    for sid, first, last in pools:
        total[sid] = total.get(sid, 0) + _size(first, last)
    return {s: (float(total.get(s, 0)), used.get(s, 0)) for (s,) in subnets}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_utilization(spark, data_dir, scale):
    dump_dir = os.path.join(data_dir, scale)
    want = _expected(dump_dir)
    rows = q.subnet_ip_utilization(spark, dump_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        total, used = want[r["subnet_id"]]
        assert abs(r["total"] - total) <= 1e-12 * max(total, 1.0)
        assert r["used"] == used
        assert r["free"] == pytest.approx(total - used, rel=1e-12)
        assert (r["ratio"] is None) if total == 0 else r["ratio"] == pytest.approx(used / total)
    totals = {r["cidr"] + "|" + r["subnet_name"]: r["value"]
              for r in q.neutron_ip_total(spark, dump_dir).collect()}
    assert len(totals) <= len(want)
    used_rows = q.neutron_ip_used(spark, dump_dir).collect()
    assert sum(r["value"] for r in used_rows) == sum(
        u for s, (_, u) in want.items())
