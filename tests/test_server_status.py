"""Server status samples against a row-by-row Python computation of the same rules."""

from __future__ import annotations

import hashlib
import os

import duckdb
import pytest

from cloudgauge import queries as q

# Resolved status of a (vm_state, task_state) pair, before the vm_state-only map.
OVERRIDES = {}
for vm, tasks, status in (
        (("active",), ("shelving", "shelving_image_pending_upload", "shelving_image_uploading",
                       "shelving_offloading"), "SHELVED"),
        (("active", "stopped"), ("rebuilding", "rebuild_block_device_mapping",
                                 "rebuild_spawning"), "REBUILD"),
        (("active", "stopped"), ("resize_prep", "resize_migrating", "resize_migrated",
                                 "resize_finish"), "RESIZE"),
        (("active", "paused"), ("migrating",), "MIGRATING"),
        (("resized",), ("resize_reverting",), "REVERT_RESIZE")):
    for v in vm:
        for t in tasks:
            OVERRIDES[(v, t)] = status
BASE = {"active": "ACTIVE", "building": "BUILD", "stopped": "SHUTOFF", "resized": "VERIFY_RESIZE",
        "paused": "PAUSED", "suspended": "SUSPENDED", "rescued": "RESCUE", "error": "ERROR",
        "deleted": "DELETED", "soft-delete": "SOFT_DELETED", "shelved": "SHELVED",
        "shelved_offloaded": "SHELVED_OFFLOADED"}
CODES = ["ACTIVE", "BUILDING", "DELETED", "ERROR", "HARD_REBOOT", "PASSWORD", "REBOOT", "REBUILD",
         "RESCUE", "RESIZE", "SHUTOFF", "SUSPENDED", "UNKNOWN", "VERIFY_RESIZE", "MIGRATING",
         "PAUSED", "REVERT_RESIZE", "SHELVED", "SHELVED_OFFLOADED", "SOFT_DELETED", "BUILD"]


def _expected(dump_dir):
    con = duckdb.connect()
    inst = con.execute(f"""
        SELECT i.*, f.flavorid FROM read_parquet('{dump_dir}/nova_instances.parquet') i
        LEFT JOIN read_parquet('{dump_dir}/nova_flavors.parquet') f ON f.id = i.instance_type_id
        WHERE i.deleted = 0""").fetchdf()
    out = {}
    inst = inst.astype(object).where(inst.notna(), None)
    for r in inst.to_dict("records"):
        def s(v):
            return "" if v is None else v
        vm, task = r["vm_state"], r["task_state"]
        status = OVERRIDES.get((vm, task)) or BASE.get(vm) or s(vm).upper()
        host_id = ""
        if r["project_id"] is not None and r["host"] is not None:
            host_id = hashlib.sha224((r["project_id"] + r["host"]).encode()).hexdigest()
        out[r["uuid"]] = {
            "id": r["uuid"], "name": s(r["display_name"]), "status": status,
            "tenant_id": s(r["project_id"]), "user_id": s(r["user_id"]),
            "availability_zone": s(r["availability_zone"]), "flavor_id": s(r["flavorid"]),
            "host_id": host_id, "hypervisor_hostname": s(r["host"]),
            "instance_libvirt": "instance-%08x" % int(r["id"]), "address_ipv4": "",
            "address_ipv6": "", "value": float(CODES.index(status)) if status in CODES else -1.0}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_server_status(spark, data_dir, scale):
    dump_dir = os.path.join(data_dir, scale)
    got = {r["uuid"]: r.asDict() for r in q.nova_server_status(spark, dump_dir).collect()}
    want = _expected(dump_dir)
    assert set(got) == set(want)
    for uuid, row in want.items():
        g = dict(got[uuid])
        g.pop("uuid")
        assert g == row, (uuid, g, row)
