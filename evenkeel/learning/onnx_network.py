"""Inference for pretrained networks with ONNX Runtime. No other module depends on ``onnxruntime``."""

import posixpath
from functools import cached_property

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession


class OnnxNetwork:
    """A wrapper for the ONNX model file at ``path``, which Spark distributes to each executor once.

    The model takes float images in NCHW layout. Its first output is the feature vectors, and its second is the
    logits, one per image.
    """

    def __init__(self, spark: SparkSession, path: str):
        spark.sparkContext.addFile(path)
        self.file_name = posixpath.basename(path)

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(SparkFiles.get(self.file_name), options)

    def __call__(self, images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tensors = np.ascontiguousarray(images, np.float32)
        features, logits = self._session.run(
            None, {self._session.get_inputs()[0].name: tensors}
        )[:2]
        return features.reshape(len(images), -1), logits.reshape(len(images))
