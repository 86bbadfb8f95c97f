"""Loan default prediction: features, splits, distributed training, exact metrics and scoring.

The models are analytical benchmarks. Training uses balanced class weights, so predicted
probabilities rank risk but overestimate it; ``metrics.compute_calibration`` measures the gap.
"""

from pyspark import cloudpickle

import lendgauge

# Pickle by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(lendgauge)
