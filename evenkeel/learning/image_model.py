"""Shared base class for image classifiers. Callers supply the network and its pretrained weights."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

from evenkeel.imaging import warps
from evenkeel.imaging.augmentation import (
    AUGMENTATION,
    apply_plan,
    sample_plan,
    get_enabled_steps,
)
from evenkeel.study import BATCH_SIZE

SHARD_PIXELS = 1 << 22


@dataclass(frozen=True)
class ImageModel:
    """Base class for an image ``Classifier`` with an input ``size`` of (height, width).

    Subclasses implement ``initial_weights``, ``logits`` and ``step``. Inputs are normalised tensors of shape
    (N, C, H, W). During training, augmentations are resampled every epoch.
    """

    size: tuple[int, int]
    augmentation: Mapping[str, Mapping] = field(default_factory=AUGMENTATION.copy)
    sync_every: int | None = 1

    @property
    def shard_rows(self) -> int:
        return max(SHARD_PIXELS // (self.size[0] * self.size[1]), BATCH_SIZE)

    def inputs(
        self, features: np.ndarray, rng: np.random.Generator | None = None
    ) -> np.ndarray:
        images = warps.scale_pixels(
            features.reshape(-1, len(warps.CHANNELS), *self.size)
        )
        if rng is not None:
            steps = get_enabled_steps(self.augmentation)
            images = apply_plan(images, steps, sample_plan(steps, len(images), rng))
        return warps.normalise(images)
