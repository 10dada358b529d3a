"""Batched image transforms with per-image parameters.

A batch is a float array of shape (N, C, H, W) with values in [0, 1]. It has three channels, or one for greyscale;
``normalise`` expands greyscale to three channels.
"""

import numpy as np

# ImageNet means and standard deviations, and ITU-R 601 luma weights, in RGB order.
CHANNELS = ("red", "green", "blue")
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
LUMA_WEIGHTS = (0.299, 0.587, 0.114)


def _broadcast_per_image(values: np.ndarray) -> np.ndarray:
    return np.asarray(values, np.float32)[:, None, None, None]


def _broadcast_per_channel(
    values: tuple[float, float, float], images: np.ndarray
) -> np.ndarray:
    return np.array(values, images.dtype)[:, None, None]


def scale_pixels(pixels: np.ndarray) -> np.ndarray:
    """Scale 8-bit pixel values to floats in [0, 1]."""
    return pixels / np.float32(255)


def normalise(images: np.ndarray) -> np.ndarray:
    """Normalise each channel with the ImageNet statistics that pretrained networks expect."""
    return (
        images - _broadcast_per_channel(CHANNEL_MEANS, images)
    ) / _broadcast_per_channel(CHANNEL_STDS, images)


def _resample_rows(
    images: np.ndarray, start: np.ndarray, length: np.ndarray, n_rows: int
) -> np.ndarray:
    """Resample ``length`` rows of each image, beginning at ``start``, to ``n_rows`` and transpose the result.

    Uses a bilinear filter, widened when downsampling so that no source row is skipped.
    """
    height = images.shape[2]
    start = start[:, None]
    length = length[:, None]
    centres = start + (np.arange(n_rows) + 0.5) * length / n_rows - 0.5
    radius = np.maximum(length / n_rows, 1)
    src_rows = (
        np.floor(centres - radius).astype(int)
        + np.arange(1, 2 * radius.max() + 1, dtype=int)[:, None, None]
    )
    weights = (
        np.maximum(1 - abs(src_rows - centres) / radius, 0)
        * (src_rows >= start)
        * (src_rows < start + length)
    )
    weights = (weights / weights.sum(axis=0)).astype(np.float32)

    by_row = np.ascontiguousarray(images.swapaxes(1, 2))
    image_indices = np.arange(len(images))[:, None]
    taps = zip(weights[..., None, None], src_rows.clip(0, height - 1))
    return sum(
        weight * by_row[image_indices, src_row] for weight, src_row in taps
    ).transpose(0, 2, 3, 1)


def resize(images: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """Resize images to ``size``, given as (height, width)."""
    if images.shape[2:] == tuple(size):
        return images
    start, (height, width) = np.zeros(1), np.array(images.shape[2:])[:, None]
    return _resample_rows(
        _resample_rows(images, start, height, size[0]), start, width, size[1]
    )


def crop_box(
    size: tuple[int, int], crop_scale, crop_log_aspect, crop_top, crop_left
) -> tuple[np.ndarray, ...]:
    """Return (top, left, height, width) in whole pixels for a crop covering ``crop_scale`` of the image area.

    The aspect ratio is relative to that of the image and is clamped so that the crop fits.
    """
    height_fraction = np.clip(
        np.sqrt(crop_scale / np.exp(crop_log_aspect)), crop_scale, 1
    )
    fractions = (height_fraction, crop_scale / height_fraction)
    starts = []
    lengths = []
    for n_pixels, fraction, relative_offset in zip(
        size, fractions, (crop_top, crop_left)
    ):
        lengths.append(np.maximum(np.rint(fraction * n_pixels), 1))
        starts.append(
            np.minimum(
                np.floor(relative_offset * (n_pixels - lengths[-1] + 1)),
                n_pixels - lengths[-1],
            )
        )
    return *starts, *lengths


def crop(
    images: np.ndarray, crop_scale, crop_log_aspect, crop_top, crop_left
) -> np.ndarray:
    """Crop each image to its ``crop_box`` and resize it back to the original size."""
    top, left, height, width = crop_box(
        images.shape[2:], crop_scale, crop_log_aspect, crop_top, crop_left
    )
    return _resample_rows(
        _resample_rows(images, top, height, images.shape[2]),
        left,
        width,
        images.shape[3],
    )


def rotate(images: np.ndarray, rotation_degrees) -> np.ndarray:
    """Rotate anticlockwise about the centre with nearest-neighbour interpolation, filling empty corners with black."""
    n_images, _, height, width = images.shape
    angle = _broadcast_per_image(np.radians(rotation_degrees))[:, 0]
    y, x = (
        np.arange(length, dtype=np.float32) - (length - 1) / 2
        for length in (height, width)
    )
    rows = np.rint(y[:, None] * np.cos(angle) + (x * np.sin(angle) + (height - 1) / 2))
    columns = np.rint(
        (x * np.cos(angle) + (width - 1) / 2) - y[:, None] * np.sin(angle)
    )

    # Pad with one black row and column. Out-of-bounds indices clip to -1 or height/width, which both select the padding.
    padded = np.pad(images.transpose(0, 2, 3, 1), ((0, 0), (0, 1), (0, 1), (0, 0)))
    rows = rows.clip(-1, height).astype(np.intp)
    columns = columns.clip(-1, width).astype(np.intp)
    return padded[np.arange(n_images)[:, None, None], rows, columns].transpose(
        0, 3, 1, 2
    )


def jitter(images: np.ndarray, brightness, contrast, saturation, hue) -> np.ndarray:
    """Scale brightness, contrast and saturation in that order, then shift the hue by a fraction of the colour wheel."""
    images = _blend(images, 0.0, brightness)
    images = _blend(images, _luma(images).mean(axis=(2, 3), keepdims=True), contrast)
    if images.shape[1] == 1:
        return images
    return _shift_hue(_blend(images, _luma(images), saturation), hue)


def _blend(
    images: np.ndarray, base: np.ndarray | float, factor: np.ndarray
) -> np.ndarray:
    return np.clip(base + _broadcast_per_image(factor) * (images - base), 0, 1)


def _luma(images: np.ndarray) -> np.ndarray:
    return (
        images
        if images.shape[1] == 1
        else (images * _broadcast_per_channel(LUMA_WEIGHTS, images)).sum(
            axis=1, keepdims=True
        )
    )


def _shift_hue(images: np.ndarray, hue_shift: np.ndarray) -> np.ndarray:
    value = images.max(axis=1, keepdims=True)
    chroma = value - images.min(axis=1, keepdims=True)
    red, green, blue = np.split(images, 3, axis=1)
    hue_terms = [green - blue, blue - red + 2 * chroma]
    sector = np.select(
        [red == value, green == value], hue_terms, red - green + 4 * chroma
    ) / np.maximum(chroma, 1e-6)
    phase = (
        sector
        + 6 * _broadcast_per_image(hue_shift)
        + _broadcast_per_channel((5, 3, 1), images)
    )
    phase -= 6 * np.floor(phase / 6)
    return value - chroma * np.clip(np.minimum(phase, 4 - phase), 0, 1)


def blur(images: np.ndarray, blur_kernel, blur_sigma) -> np.ndarray:
    """Apply a Gaussian blur with reflection padding."""
    radius = int(blur_kernel.max()) // 2
    offsets = np.arange(-radius, radius + 1)[:, None]
    taps = np.exp(-0.5 * (offsets / blur_sigma) ** 2) * (
        abs(offsets) <= blur_kernel // 2
    )
    taps = [_broadcast_per_image(tap) for tap in taps / taps.sum(axis=0)]
    height, width = images.shape[2:]
    padded = np.pad(
        images, ((0, 0), (0, 0), (radius, radius), (radius, radius)), "reflect"
    )
    vertical_pass = sum(
        tap * padded[:, :, shift : shift + height] for shift, tap in enumerate(taps)
    )
    return sum(
        tap * vertical_pass[..., shift : shift + width]
        for shift, tap in enumerate(taps)
    )
