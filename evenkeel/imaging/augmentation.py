"""Configuration for random image augmentation.

A configuration is an ordered mapping of step names to their settings:

- ``enabled``: the step is skipped unless this is true.
- ``chance``: probability of applying the step; defaults to 1.
- ``ranges``: minimum and maximum of each parameter, sampled uniformly. Integer bounds produce integer values.
- ``details``: additional ranges, included in a plan only on request.
- ``warp``: a function taking an image batch and the parameters; not required for the four built-in steps.
- ``size``: the height and width that all outputs are resized to, such as ``(1200, 800)``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from evenkeel.imaging import warps

# Augmentation settings used in the study.
AUGMENTATION = {
    "crop": {
        "enabled": True,
        "ranges": {"crop_scale": (0.7, 1.0)},
        "details": {
            "crop_log_aspect": (-0.2877, 0.2877),
            "crop_top": (0.0, 1.0),
            "crop_left": (0.0, 1.0),
        },
    },
    "rotation": {
        "enabled": True,
        "chance": 0.4,
        "ranges": {"rotation_degrees": (-5.0, 5.0)},
    },
    "colour_jitter": {
        "enabled": True,
        "chance": 0.2,
        "ranges": {
            "brightness": (0.6, 1.4),
            "contrast": (0.6, 1.4),
            "saturation": (0.6, 1.4),
            "hue": (-0.2, 0.2),
        },
    },
    "blur": {
        "enabled": True,
        "chance": 0.2,
        "ranges": {"blur_kernel": (3, 3)},
        "details": {"blur_sigma": (0.1, 2.0)},
    },
}

BUILT_IN_TRANSFORMS = {
    "crop": warps.crop,
    "rotation": warps.rotate,
    "colour_jitter": warps.jitter,
    "blur": warps.blur,
}


@dataclass(frozen=True)
class AugmentationParameter:
    """A step parameter that is sampled uniformly for each image."""

    name: str
    low: float
    high: float

    @property
    def is_whole(self) -> bool:
        return isinstance(self.low, int) and isinstance(self.high, int)

    def scale(self, uniform):
        """Scale a column or array from [0, 1) to this range. Callers must floor the result for integer parameters."""
        return self.low + uniform * (self.high - self.low + self.is_whole)


@dataclass(frozen=True)
class AugmentationStep:
    """An enabled step in an augmentation configuration."""

    name: str
    chance: float
    parameters: tuple[AugmentationParameter, ...]
    warp: Callable | None


def get_enabled_steps(
    config: Mapping[str, Mapping], detailed: bool = True
) -> list[AugmentationStep]:
    """Return the enabled steps in order, including their ``details`` parameters only if ``detailed`` is true."""
    steps = []
    for name, settings in config.items():
        if settings.get("enabled"):
            ranges = {
                **settings["ranges"],
                **(settings.get("details", {}) if detailed else {}),
            }
            parameters = tuple(
                AugmentationParameter(parameter, *bounds)
                for parameter, bounds in ranges.items()
            )
            transform = settings.get("warp", BUILT_IN_TRANSFORMS.get(name))
            steps.append(
                AugmentationStep(
                    name, settings.get("chance", 1.0), parameters, transform
                )
            )
    return steps


def get_output_size(config: Mapping[str, Mapping]) -> tuple[int, int] | None:
    """Return the last ``size`` set by an enabled step, or None if images keep their original size."""
    sizes = [
        settings["size"]
        for settings in config.values()
        if settings.get("enabled") and "size" in settings
    ]
    return tuple(sizes[-1]) if sizes else None


def sample_plan(
    steps: Sequence[AugmentationStep], n_images: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Sample parameters for each image in a batch, using NaN where a step does not apply."""
    plan = {}
    for step in steps:
        selected = rng.random(n_images) < step.chance
        for parameter in step.parameters:
            values = parameter.scale(rng.random(n_images))
            plan[parameter.name] = np.where(
                selected, np.floor(values) if parameter.is_whole else values, np.nan
            )
    return plan


def apply_plan(
    images: np.ndarray,
    steps: Sequence[AugmentationStep],
    plan: Mapping[str, np.ndarray],
) -> np.ndarray:
    """Apply each step, in order, to the images that have parameters for it in ``plan``."""
    images = images.copy()
    for step in steps:
        if step.warp is None or not step.parameters:
            raise ValueError(
                f"The step {step.name} needs a warp and at least one parameter."
            )
        selected = ~np.isnan(plan[step.parameters[0].name])
        if selected.any():
            images[selected] = step.warp(
                images[selected],
                **{p.name: plan[p.name][selected] for p in step.parameters},
            )
    return images
