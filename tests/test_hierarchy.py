"""Project tree roll-up against a brute-force walk over random parent links."""

from __future__ import annotations

import random

from cloudgauge.plans import reports
from cloudgauge.sources.catalog import Catalog
from cloudgauge.sources.schemas import TABLES


def _frame(spark, name, rows):
    schema = TABLES[name].schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _brute_force(parent: dict[str, str | None], own: dict[str, tuple[int, int]]):
    def chain(p):
        seen, node = [], p
        while True:
            nxt = parent[node]
            if nxt is None:
                return seen, True
            if nxt in seen or nxt == p:
                return seen, False
            seen.append(nxt)
            node = nxt

    info = {p: chain(p) for p in parent}
    on_cycle = {p for p in parent if not info[p][1] and p in _cycle_members(parent, p)}
    out = {}
    for p in parent:
        ancestors, rooted = info[p]
        depth = len(ancestors) if rooted else None
        if p in on_cycle:
            total = own[p]
        else:
            desc = [q for q in parent if p in info[q][0] and q not in on_cycle]
            total = tuple(own[p][i] + sum(own[q][i] for q in desc) for i in range(2))
        out[p] = (depth, own[p][0], own[p][1], total[0], total[1])
    return out


def _cycle_members(parent, start):
    node, path = start, []
    while node is not None and node not in path:
        path.append(node)
        node = parent[node]
    return set(path[path.index(node):]) if node is not None else set()


def test_random_forests(spark):
    rng = random.Random(8)
    for trial in range(3):
        n = 60
        ids = [f"p{trial}_{i}" for i in range(n)]
        parent = {}
        for i, p in enumerate(ids):
            r = rng.random()
            if r < 0.15:
                parent[p] = None
            elif r < 0.2:
                parent[p] = p                      # its own parent: a root
            elif r < 0.25:
                parent[p] = "unknown-" + p         # a parent that is no project: a root
            else:
                parent[p] = rng.choice(ids)        # anything, cycles included
        effective = {p: (None if q is None or q == p or q not in parent else q)
                     for p, q in parent.items()}
        own = {p: (rng.randint(0, 3), 0) for p in ids}
        instances, k = [], 0
        for p in ids:
            for _ in range(own[p][0]):
                v = rng.randint(1, 8)
                instances.append({"id": k, "uuid": f"u{trial}_{k}", "project_id": p, "vcpus": v,
                                  "deleted": 0})
                own[p] = (own[p][0], own[p][1] + v)
                k += 1
        projects = [{"id": p, "name": p, "domain_id": "d", "is_domain": False,
                     "parent_id": parent[p]} for p in ids]
        cat = Catalog(spark, {"keystone_project": _frame(spark, "keystone_project", projects),
                              "nova_instances": _frame(spark, "nova_instances", instances)},
                      {}, {"keystone_project", "nova_instances"})
        got = {r["project_id"]: (r["depth"], r["own_instances"], r["own_vcpus"],
                                 r["total_instances"], r["total_vcpus"])
               for r in reports.project_tree_rollup(cat).collect()}
        assert got == _brute_force(effective, own), trial
