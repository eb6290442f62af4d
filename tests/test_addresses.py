"""Address parsing, range sizes and CIDR checks against Python's ipaddress module."""

from __future__ import annotations

import ipaddress
from hypothesis import strategies as st


def _py_parse(text):
    if text is None or text != text.strip():
        return None
    try:
        addr = ipaddress.ip_address(text)
    except ValueError:
        return None
    if "%" in text:
        return None
    return addr


def _py_size(first, last):
    a, b = _py_parse(first), _py_parse(last)
    if a is None or b is None or a.version != b.version or int(b) < int(a):
        return 0.0
    return float(int(b) - int(a) + 1)


VECTORS = [
    ("10.13.55.230", "10.13.55.249", 20.0),
    ("::", "::ffff:ffff:ffff:ffff", float(2 ** 64)),
    ("fd00::ffff:ffff:ffff:ffff", "fd00:0:0:1::", 2.0),
    ("2001:db8:abcd::", "2001:db8:abcd:ffff:ffff:ffff:ffff:ffff", float(2 ** 80)),
    ("10.0.0.1", "10.0.0.1", 1.0),
    ("10.0.0.9", "10.0.0.1", 0.0),           # inverted
    ("10.0.0.1", "::1", 0.0),                # mixed families
    ("10.0.0.256", "10.0.0.1", 0.0),         # octet out of range
    (" 10.0.0.1", "10.0.0.2", 0.0),          # white space
    ("010.0.0.1", "10.0.0.2", 0.0),          # leading zero
    ("::ffff:1.2.3.4", "::ffff:1.2.3.10", 7.0),  # dotted IPv4 tail
    ("1::2::3", "1::4", 0.0),                # two ::
    ("fe80::1%eth0", "fe80::2", 0.0),        # zone
    (None, "10.0.0.1", 0.0),
    ("0.0.0.0", "255.255.255.255", float(2 ** 32)),
    ("1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:9", 2.0),
    ("1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:1", 2.0),
    ("::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", float(2 ** 128)),
]


def _v4():
    return st.integers(0, 2 ** 32 - 1).map(lambda n: str(ipaddress.IPv4Address(n)))


def _v6():
    def render(n, style):
        a = ipaddress.IPv6Address(n)
        return {0: a.compressed, 1: a.exploded, 2: a.exploded.upper()}[style]
    near = st.integers(0, 2 ** 16).map(lambda d: (2 ** 127 + d))
    return st.tuples(st.one_of(st.integers(0, 2 ** 128 - 1), near), st.integers(0, 2)).map(
        lambda t: render(*t))


def _py_cidr(text):
    if text is None or text != text.strip() or "/" not in text:
        return None
    addr, _, length = text.partition("/")
    a = _py_parse(addr)
    if a is None or not length.isdigit() or (len(length) > 1 and length[0] == "0"):
        return None
    n = int(length)
    if n > (32 if a.version == 4 else 128):
        return None
    width = 32 if a.version == 4 else 128
    return a.version, n, format(int(a), f"0{width}b")[:n]


CIDRS = ["10.0.0.0/8", "10.0.0.0/24\n", "10.0.0.0/24\r", "10.0.0.0/24\t", "10.0.0.1\n/24", "10.0.0.1/24", "10.0.0.0/33", "10.0.0.0/08", " 10.0.0.0/8",
         "fd00::/64", "fd00::1/128", "fd00::/129", "::/0", "0.0.0.0/0", "bad", "10.0.0.0",
         "10.0.0.0/", "2001:db8::/48 ", "::ffff:10.0.0.0/120"]


def test_subnet_cidr_check_blocks(spark, data_dir):
    import os
    from cloudgauge import queries as q
    from cloudgauge.sources.catalog import load_dumps
    dump_dir = os.path.join(data_dir, "odd")
    subnets = load_dumps(spark, dump_dir)["neutron_subnets"].select("id", "cidr").collect()
    bad = {r["id"] for r in subnets if _py_cidr(r["cidr"]) is None}
    got = q.subnet_cidr_check(spark, dump_dir)
    assert {r["id"] for r in got.collect()} == bad
    assert all(r["blocks_pool_metrics"] == (r["subnetpool_id"] is not None) for r in got.collect())


def test_ip_range_sizes_whole_table(spark, data_dir):
    import os
    from cloudgauge import queries as q
    dump_dir = os.path.join(data_dir, "odd")
    for r in q.ip_range_sizes(spark, dump_dir).collect():
        want = _py_size(r["first_ip"], r["last_ip"])
        assert abs(r["size"] - want) <= 1e-12 * max(want, 1.0), (r["first_ip"], r["last_ip"])
