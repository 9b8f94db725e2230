"""Decoding classic PCAP captures into packet rows.

This is the one step Spark's built-in functions cannot express: records have
variable lengths, so finding them is a sequential walk over each file. It
runs inside ``mapInPandas``: each task decodes whole files it was given
(capture files are bounded by their rotation interval), walks the record
headers in a tight loop, and extracts every header field with vectorised
NumPy over a fixed-width byte matrix, emitting Arrow batches of at most
``CHUNK`` packets so memory stays bounded for large files.
"""

from __future__ import annotations

import ipaddress
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd

# Rows per emitted batch, and bytes of each record kept for header parsing.
CHUNK = 200_000
HEAD = 128

# Classic PCAP magic numbers as they appear in the first four bytes:
# (byte order, nanosecond timestamps).
MAGIC = {
    b"\xd4\xc3\xb2\xa1": ("<", False),
    b"\xa1\xb2\xc3\xd4": (">", False),
    b"\x4d\x3c\xb2\xa1": ("<", True),
    b"\xa1\xb2\x3c\x4d": (">", True),
}

LINKTYPE_ETHERNET = 1
ETH_IPV4, ETH_IPV6, ETH_VLAN = 0x0800, 0x86DD, 0x8100
TCP, UDP, ICMP, ICMPV6 = 6, 17, 1, 58

DECODED_SCHEMA = (
    "path string, packet_no bigint, ts timestamp, src_ip string, dst_ip string, src_port int, "
    "dst_port int, protocol int, ip_length int, payload_len int, tcp_flags int, frame_len int, error string"
)

_COLUMNS = ["path", "packet_no", "ts", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
            "ip_length", "payload_len", "tcp_flags", "frame_len", "error"]


class CaptureError(ValueError):
    """A capture file that cannot be decoded."""


def _records(content: bytes) -> tuple[str, bool, int, np.ndarray]:
    """Validate the file and return (byte order, nanos, link type, records).

    ``records`` has one row per record: body offset, captured length,
    seconds, fraction, original length.
    """
    if len(content) < 4:
        raise CaptureError("file is shorter than the 4-byte magic number")
    head = MAGIC.get(bytes(content[:4]))
    if head is None:
        raise CaptureError(f"not a classic PCAP file (magic {bytes(content[:4]).hex()})")
    order, nanos = head
    if len(content) < 24:
        raise CaptureError("incomplete 24-byte global header")
    link = struct.unpack_from(order + "I", content, 20)[0] & 0xFFFF
    rec = struct.Struct(order + "IIII")
    n = len(content)
    pos = 24
    out = []
    append = out.append
    unpack = rec.unpack_from
    while pos < n:
        if pos + 16 > n:
            raise CaptureError(f"record header cut short at byte {pos}")
        sec, frac, incl, orig = unpack(content, pos)
        body = pos + 16
        if body + incl > n:
            raise CaptureError(f"record body cut short at byte {body} (needs {incl} bytes)")
        append((body, incl, sec, frac, orig))
        pos = body + incl
    arr = np.array(out, dtype=np.int64).reshape(-1, 5)
    return order, nanos, link, arr


def _u16(m: np.ndarray, off: np.ndarray) -> np.ndarray:
    rows = np.arange(m.shape[0])
    o = np.clip(off, 0, HEAD - 2)
    return (m[rows, o].astype(np.int64) << 8) | m[rows, o + 1]


def _u8(m: np.ndarray, off: np.ndarray) -> np.ndarray:
    rows = np.arange(m.shape[0])
    return m[rows, np.clip(off, 0, HEAD - 1)].astype(np.int64)


def _ipv4_text(m: np.ndarray, off: np.ndarray) -> np.ndarray:
    parts = [_u8(m, off + i).astype(str) for i in range(4)]
    return np.char.add(np.char.add(np.char.add(np.char.add(np.char.add(np.char.add(
        parts[0], "."), parts[1]), "."), parts[2]), "."), parts[3])


def _ipv6_text(m: np.ndarray, off: np.ndarray) -> list[str]:
    rows = np.arange(m.shape[0])[:, None]
    cols = np.clip(off[:, None] + np.arange(16)[None, :], 0, HEAD - 1)
    raw = m[rows, cols]
    cache: dict[bytes, str] = {}
    out = []
    for r in raw:
        b = r.tobytes()
        s = cache.get(b)
        if s is None:
            s = cache[b] = ipaddress.IPv6Address(b).compressed
        out.append(s)
    return out


def _decode_chunk(content: bytes, recs: np.ndarray, nanos: bool, first_no: int) -> pd.DataFrame:
    """Decode one chunk of records into packet rows (IP + TCP/UDP/ICMP only)."""
    n = recs.shape[0]
    body, incl = recs[:, 0], recs[:, 1]
    buf = np.frombuffer(content, dtype=np.uint8)
    keep = np.minimum(incl, HEAD)
    idx = body[:, None] + np.arange(HEAD)[None, :]
    mask = np.arange(HEAD)[None, :] < keep[:, None]
    m = np.where(mask, buf[np.clip(idx, 0, len(buf) - 1)], 0).astype(np.uint8)

    zero = np.zeros(n, dtype=np.int64)
    eth = _u16(m, zero + 12)
    vlan = eth == ETH_VLAN
    l3 = np.where(vlan, 18, 14)
    etype = np.where(vlan, _u16(m, zero + 16), eth)
    v4 = (etype == ETH_IPV4) & (incl >= l3 + 20) & ((_u8(m, l3) >> 4) == 4)
    v6 = (etype == ETH_IPV6) & (incl >= l3 + 40) & ((_u8(m, l3) >> 4) == 6)
    ihl = (_u8(m, l3) & 0x0F) * 4
    v4 &= (ihl >= 20) & (incl >= l3 + ihl)
    proto = np.where(v4, _u8(m, l3 + 9), np.where(v6, _u8(m, l3 + 6), -1))
    ip_len = np.where(v4, _u16(m, l3 + 2), np.where(v6, _u16(m, l3 + 4) + 40, 0))
    ip_hdr = np.where(v4, ihl, 40)
    l4 = l3 + ip_hdr
    is_tcp = proto == TCP
    is_udp = proto == UDP
    is_icmp = np.where(v4, proto == ICMP, proto == ICMPV6)
    ok = (v4 | v6) & (
        (is_tcp & (incl >= l4 + 14)) | (is_udp & (incl >= l4 + 4)) | is_icmp
    )
    if not ok.any():
        return pd.DataFrame(columns=_COLUMNS)
    sel = np.nonzero(ok)[0]
    m, l3, l4 = m[sel], l3[sel], l4[sel]
    proto, ip_len, ip_hdr = proto[sel], ip_len[sel], ip_hdr[sel]
    is_tcp, is_udp, v4s = is_tcp[sel], is_udp[sel], v4[sel]
    ports = is_tcp | is_udp
    sport = np.where(ports, _u16(m, l4), 0)
    dport = np.where(ports, _u16(m, l4 + 2), 0)
    t_hdr = np.where(is_tcp, (_u8(m, l4 + 12) >> 4) * 4, 8)
    payload = np.maximum(ip_len - ip_hdr - t_hdr, 0)
    flags = np.where(is_tcp, _u8(m, l4 + 13), -1)

    src = np.empty(len(sel), dtype=object)
    dst = np.empty(len(sel), dtype=object)
    if v4s.any():
        src[v4s] = _ipv4_text(m[v4s], l3[v4s] + 12)
        dst[v4s] = _ipv4_text(m[v4s], l3[v4s] + 16)
    if (~v4s).any():
        src[~v4s] = _ipv6_text(m[~v4s], l3[~v4s] + 8)
        dst[~v4s] = _ipv6_text(m[~v4s], l3[~v4s] + 24)

    sec, frac, orig = recs[sel, 2], recs[sel, 3], recs[sel, 4]
    micros = sec * 1_000_000 + (frac // 1000 if nanos else frac)
    return pd.DataFrame({
        "path": None,
        "packet_no": (first_no + sel).astype(np.int64),
        "ts": pd.to_datetime(micros, unit="us", utc=True),
        "src_ip": src,
        "dst_ip": dst,
        "src_port": sport.astype(np.int32),
        "dst_port": dport.astype(np.int32),
        "protocol": proto.astype(np.int32),
        "ip_length": ip_len.astype(np.int32),
        "payload_len": payload.astype(np.int32),
        "tcp_flags": pd.Series(flags).where(flags >= 0).astype("Int32").to_numpy(),
        "frame_len": orig.astype(np.int32),
        "error": None,
    })


def decode_file(path: str, content: bytes) -> Iterator[pd.DataFrame]:
    """Packet rows of one capture, or a single error row when it is failed.

    The whole file is validated before any row is emitted, and chunks with
    no IP packet emit nothing, so a failed file never contributes packets.
    """
    try:
        order, nanos, link, recs = _records(content)
        if link != LINKTYPE_ETHERNET:
            raise CaptureError(f"unsupported link type {link}")
    except CaptureError as err:
        yield _error_row(path, err)
        return
    found = False
    for start in range(0, recs.shape[0], CHUNK):
        part = _decode_chunk(content, recs[start:start + CHUNK], nanos, start)
        if len(part):
            found = True
            part["path"] = path
            yield part
    if not found:
        yield _error_row(path, CaptureError("no IPv4 or IPv6 packet carrying TCP, UDP or ICMP"))


def _error_row(path: str, err: Exception) -> pd.DataFrame:
    return pd.DataFrame({c: [None] for c in _COLUMNS}).assign(path=path, error=str(err))


def decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (path, content) rows in, packet or error rows out."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for out in decode_file(path, bytes(content) if content is not None else b""):
                yield out[_COLUMNS]
