"""Spark jobs for genomic prediction in crop breeding, from VCF files to trait predictions."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
