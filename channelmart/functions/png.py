"""Pixels of greyscale PNG images, as stored image files hold them."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _chunks(content: bytes) -> dict[bytes, bytes]:
    """Chunk contents by kind, with data chunks joined; fails unless the file is complete."""
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG image" if content else "empty image file")
    found: dict[bytes, bytes] = {}
    at = len(SIGNATURE)
    while b"IEND" not in found:
        if at + 12 > len(content):
            raise ValueError("truncated PNG image")
        size, kind = struct.unpack_from(">I4s", content, at)
        body = content[at + 8 : at + 8 + size]
        at += size + 12
        if at > len(content):
            raise ValueError("truncated PNG image")
        if zlib.crc32(kind + body) != int.from_bytes(content[at - 4 : at], "big"):
            raise ValueError("damaged PNG image")
        found[kind] = found.get(kind, b"") + body
    if at != len(content):
        raise ValueError("data after the end of a PNG image")
    return found


def _average(row: list[int], above: list[int]) -> list[int]:
    left, out = 0, []
    for value, up in zip(row, above):
        left = (value + (left + up) // 2) & 255
        out.append(left)
    return out


def _paeth(row: list[int], above: list[int]) -> list[int]:
    left = corner = 0
    out = []
    for value, up in zip(row, above):
        guess = left + up - corner
        near = min((abs(guess - left), 0, left), (abs(guess - up), 1, up), (abs(guess - corner), 2, corner))[2]
        left, corner = (value + near) & 255, up
        out.append(left)
    return out


def grey_pixels(content: bytes) -> np.ndarray:
    """Grey values (0 to 255) by row and column of an 8-bit greyscale PNG that is not interlaced.

    Raises ``ValueError`` for anything else, also for a file that is cut off or damaged.
    """
    chunks = _chunks(content)
    if len(chunks.get(b"IHDR", b"")) != 13:
        raise ValueError("PNG image without a header")
    width, height, *form = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    if form != [8, 0, 0, 0, 0]:
        raise ValueError("only 8-bit greyscale PNG images without interlacing can be read")
    unpacker = zlib.decompressobj()
    try:
        data = unpacker.decompress(chunks.get(b"IDAT", b""), height * (width + 1) + 1)
    except zlib.error as exc:
        raise ValueError(f"damaged PNG image: {exc}") from exc
    if len(data) != height * (width + 1) or not width or not height:
        raise ValueError("PNG image data of the wrong size")
    rows = np.frombuffer(data, np.uint8).reshape(height, width + 1)
    out = np.zeros((height + 1, width), np.uint8)  # the first row stands above the image
    for y, (kind, row) in enumerate(zip(rows[:, 0].tolist(), rows[:, 1:]), 1):
        if kind == 0:
            out[y] = row
        elif kind == 1:
            out[y] = np.cumsum(row, dtype=np.uint8)
        elif kind == 2:
            out[y] = row + out[y - 1]
        elif kind in (3, 4):
            out[y] = (_average if kind == 3 else _paeth)(row.tolist(), out[y - 1].tolist())
        else:
            raise ValueError(f"unknown PNG row filter {kind}")
    return out[1:]
