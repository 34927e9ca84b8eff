"""Stub classifiers that can run on Python workers."""

import os
import sys
import time

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LengthClassifier:
    """Scores ``long`` as the input length in characters and ``short`` as a constant 5."""

    labels = ("short", "long")

    def load(self):
        return lambda batch: np.array(
            [[5, len(text)] for text in batch.texts.to_pylist()]
        )


class FailingClassifier:
    """Raises on any input, so tests can verify that inference never runs."""

    labels = ("never",)

    def load(self):
        def fail(batch):
            raise RuntimeError("the model is out of order")

        return fail


class LoadTrackingClassifier:
    """Returns the process ID and timestamp of the model load as the scores for every text."""

    labels = ("process", "time")

    def load(self):
        load_info = [os.getpid(), time.monotonic()]
        return lambda batch: np.tile(load_info, (len(batch), 1))
