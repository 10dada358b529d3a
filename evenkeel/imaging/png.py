"""Decode PNG bytes into pixel arrays.

Spark's image source only reads files and applies gamma correction to greyscale images, so stored bytes are decoded
here instead. Only non-interlaced images with 8 bits per sample are supported.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Colour types from the PNG specification, mapped to (name, samples per pixel).
COLOUR_TYPES = {
    0: ("grey", 1),
    2: ("rgb", 3),
    3: ("palette", 1),
    4: ("grey_alpha", 2),
    6: ("rgb_alpha", 4),
}

# Files are decoded once BYTES_AT_ONCE decompressed bytes are buffered, then yielded in batches of about STACK_PIXELS
# pixels. Together these limits bound memory usage per task.
BYTES_AT_ONCE = 16 << 20
STACK_PIXELS = 1 << 17


class ImageBatch(NamedTuple):
    """Images with the same decode status, identified by their input positions.

    If the status is ``ok``, ``pixels`` has shape (N, C, H, W). Greyscale images have one channel, and alpha is dropped.
    """

    positions: np.ndarray
    status: str
    colour: str | None = None
    pixels: np.ndarray | None = None


class PngDecodeError(Exception):
    """Raised when a file cannot be decoded. The argument is the status: empty, not_png, damaged or unsupported."""


def decode(contents: Iterable[bytes | None]) -> Iterator[ImageBatch]:
    """Decode files in batches of the same size and colour type so that NumPy can vectorize across images."""
    pending = defaultdict(list)
    failed = defaultdict(list)
    buffered_bytes = 0
    for position, content in enumerate(contents):
        try:
            layout, scanlines, palette = _unpack(content)
        except PngDecodeError as error:
            failed[error.args[0]].append(position)
            continue
        pending[layout].append((position, scanlines, palette))
        buffered_bytes += len(scanlines)
        if buffered_bytes >= BYTES_AT_ONCE:
            yield from _decode_batches(pending)
            pending, buffered_bytes = defaultdict(list), 0
    yield from _decode_batches(pending)
    yield from (
        ImageBatch(np.array(positions), status) for status, positions in failed.items()
    )


def _parse_chunks(content: bytes) -> dict[bytes, list[bytes]]:
    """Return chunk data up to IEND, grouped by chunk type in file order, validating each CRC."""
    chunks, start = defaultdict(list), len(SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        chunk = content[start + 4 : end]
        if zlib.crc32(chunk).to_bytes(4, "big") != content[end : end + 4]:
            raise PngDecodeError("damaged")
        chunks[chunk[:4]].append(chunk[4:])
        start = end + 4
    return chunks


def _unpack(content: bytes | None) -> tuple[tuple[int, int, int], bytes, bytes]:
    """Return (height, width, colour type), the decompressed but still filtered scanlines, and the palette."""
    if not content:
        raise PngDecodeError("empty")
    if not content.startswith(SIGNATURE):
        raise PngDecodeError("not_png")
    chunks = _parse_chunks(content)
    if next(iter(chunks)) != b"IHDR" or list(map(len, chunks[b"IHDR"])) != [13]:
        raise PngDecodeError("damaged")
    width, height, depth, colour_type, compression, filtering, interlace = (
        struct.unpack(">IIBBBBB", *chunks[b"IHDR"])
    )
    if (
        colour_type not in COLOUR_TYPES
        or compression
        or filtering
        or not width
        or not height
    ):
        raise PngDecodeError("damaged")
    if depth != 8 or interlace:
        raise PngDecodeError("unsupported")

    stride = 1 + width * COLOUR_TYPES[colour_type][1]
    decompressor = zlib.decompressobj()
    try:
        scanlines = decompressor.decompress(
            b"".join(chunks[b"IDAT"]), height * stride + 1
        )
    except (zlib.error, OverflowError) as error:
        raise PngDecodeError("damaged") from error
    if (
        len(scanlines) != height * stride
        or not decompressor.eof
        or max(scanlines[::stride]) > 4
    ):
        raise PngDecodeError("damaged")
    return (height, width, colour_type), scanlines, b"".join(chunks[b"PLTE"])


def _decode_batches(pending: dict) -> Iterator[ImageBatch]:
    for (height, width, colour_type), images in pending.items():
        colour, n_samples = COLOUR_TYPES[colour_type]
        positions, scanlines, palettes = zip(*images)
        lines = np.frombuffer(b"".join(scanlines), np.uint8).reshape(
            len(images), height, -1
        )
        samples = _unfilter(
            lines[:, :, 0],
            lines[:, :, 1:].reshape(len(images), height, width, n_samples),
        )
        batch_size = max(STACK_PIXELS // (height * width), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(images), batch_size)
        ):
            if colour == "palette":
                yield from _apply_palettes(
                    np.array(positions[batch]), samples[batch, 0], palettes[batch]
                )
            else:
                pixels = np.ascontiguousarray(
                    samples[batch, : 3 if n_samples > 2 else 1]
                )
                yield ImageBatch(np.array(positions[batch]), "ok", colour, pixels)


def _apply_palettes(
    positions: np.ndarray, indexes: np.ndarray, palettes: tuple[bytes, ...]
) -> Iterator[ImageBatch]:
    sizes = np.array([len(palette) for palette in palettes])
    valid = (
        (sizes % 3 == 0) & (sizes <= 3 * 256) & (indexes.max(axis=(1, 2)) < sizes // 3)
    )
    pixels = [
        np.frombuffer(palettes[i], np.uint8).reshape(-1, 3).T[:, indexes[i]]
        for i in np.flatnonzero(valid)
    ]
    if pixels:
        yield ImageBatch(positions[valid], "ok", "palette", np.array(pixels))
    if not valid.all():
        yield ImageBatch(positions[~valid], "damaged")


def _unfilter(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters and return samples with shape (N, C, H, W).

    A pixel depends on its left and upper neighbours, so each anti-diagonal is reconstructed from the previous two in
    one step, vectorized across images. In row-major order, an anti-diagonal is a strided slice.
    """
    n_images, height, width, n_samples = residuals.shape
    pixels = residuals.transpose(1, 2, 0, 3).copy().reshape(height * width, -1)
    filter_types = filters.T.repeat(n_samples, axis=1)
    # Predictor weights for the five filter types. Left and up weights are doubled; only the last type uses Paeth.
    w_left, w_up, w_paeth = np.int16(
        [[0, 2, 0, 1, 0], [0, 0, 2, 1, 0], [0, 0, 0, 0, 1]]
    ).take(filter_types, axis=1)
    prev_diag, prev2_diag = np.zeros((2, height + 1, pixels.shape[1]), np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        rows = slice(top, bottom)
        current = pixels[diagonal + top * (width - 1) :: max(width - 1, 1)][
            : bottom - top
        ]
        left = prev_diag[1:][rows]
        up = prev_diag[rows]
        up_left = prev2_diag[rows]
        predicted = ((w_left[rows] * left + w_up[rows] * up) >> 1) + w_paeth[
            rows
        ] * _paeth_predictor(left, up, up_left)
        current[:] = prev2_diag[1:][rows] = (current + predicted) & 0xFF
        prev_diag, prev2_diag = prev2_diag, prev_diag
    return pixels.reshape(height, width, n_images, n_samples).transpose(2, 3, 0, 1)


def _paeth_predictor(
    left: np.ndarray, up: np.ndarray, up_left: np.ndarray
) -> np.ndarray:
    """Return the neighbour closest to ``left + up - up_left``, breaking ties in argument order."""
    dist_left = abs(up - up_left)
    dist_up = abs(left - up_left)
    dist_up_left = abs(left + up - 2 * up_left)
    best_upper = up_left + (dist_up <= dist_up_left) * (up - up_left)
    return best_upper + (dist_left <= np.minimum(dist_up, dist_up_left)) * (
        left - best_upper
    )
