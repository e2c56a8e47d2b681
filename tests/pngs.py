"""A minimal PNG writer for tests (every colour type, bit depth, row filter and Adam7) and a reader of plain 8-bit PNGs."""

from __future__ import annotations

import struct
import zlib

import numpy as np

ADAM7 = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))


def _chunk(t: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _filter_rows(rows: list[bytes], bpp: int, ftype: int) -> bytes:
    out = bytearray()
    prev = bytes(len(rows[0])) if rows else b""
    for k, row in enumerate(rows):
        f = ftype if ftype >= 0 else k % 5
        out.append(f)
        for i, x in enumerate(row):
            a = row[i - bpp] if i >= bpp else 0
            b = prev[i]
            c = prev[i - bpp] if i >= bpp else 0
            pred = [0, a, b, (a + b) >> 1, _paeth(a, b, c)][f]
            out.append((x - pred) & 0xFF)
        prev = row
    return bytes(out)


def _pack(samples: np.ndarray, depth: int) -> list[bytes]:
    h = samples.shape[0]
    flat = samples.reshape(h, -1).astype(np.uint32)
    rows = []
    for y in range(h):
        if depth == 8:
            rows.append(flat[y].astype(np.uint8).tobytes())
        elif depth == 16:
            rows.append(flat[y].astype(">u2").tobytes())
        else:
            bits = "".join(format(int(v), f"0{depth}b") for v in flat[y])
            bits += "0" * (-len(bits) % 8)
            rows.append(bytes(int(bits[i:i + 8], 2) for i in range(0, len(bits), 8)))
    return rows


def encode_png(samples: np.ndarray, color: int, depth: int = 8, ftype: int = -1, interlace: int = 0,
               palette: np.ndarray | None = None) -> bytes:
    """``samples``: (h, w, channels) ints; ftype -1 cycles through the five filters."""
    h, w = samples.shape[:2]
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color]
    bpp = max(1, channels * depth // 8)
    if interlace == 0:
        raw = _filter_rows(_pack(samples, depth), bpp, ftype)
    else:
        raw = b""
        for y0, x0, dy, dx in ADAM7:
            sub = samples[y0::dy, x0::dx]
            if sub.shape[0] and sub.shape[1]:
                raw += _filter_rows(_pack(sub, depth), bpp, ftype)
    out = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, color, 0, 0, interlace))
    if palette is not None:
        out += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    out += _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")
    return out


def decode_png(data: bytes) -> tuple[int, int, np.ndarray, bool] | None:
    """(height, width, RGB pixels, whether they were grey or had alpha) of a complete 8-bit PNG, else None."""
    if not data or not data.startswith(b"\x89PNG") or not data.endswith(b"IEND\xaeB`\x82"):
        return None
    w, h, depth, color, _, _, interlace = struct.unpack(">IIBBBBB", data[16:29])
    assert depth == 8 and color != 3 and not interlace
    at, body = 8, b""
    while at < len(data):
        (size,) = struct.unpack(">I", data[at:at + 4])
        if data[at + 4:at + 8] == b"IDAT":
            body += data[at + 8:at + 8 + size]
        at += size + 12
    raw, channels = zlib.decompress(body), {0: 1, 2: 3, 4: 2, 6: 4}[color]
    rows, above = [], bytes(w * channels)
    for y in range(h):
        kind, *row = raw[y * (w * channels + 1):(y + 1) * (w * channels + 1)]
        for i in range(len(row)):
            left, corner = (row[i - channels], above[i - channels]) if i >= channels else (0, 0)
            row[i] = (row[i] + [0, left, above[i], (left + above[i]) >> 1, _paeth(left, above[i], corner)][kind]) & 0xFF
        rows.append(row)
        above = row
    pixels = np.array(rows, dtype=np.uint8).reshape(h, w, channels)
    return h, w, np.repeat(pixels[..., :1], 3, axis=2) if channels < 3 else pixels[..., :3].copy(), color != 2
