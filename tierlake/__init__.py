"""Spark jobs that maintain a medallion data lake (bronze, silver, gold) of directory listings."""

import logging
import sys

from pyspark import cloudpickle

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.session import build_session
from tierlake.sources.lake import Lake

__all__ = ["LISTINGS", "DatasetSpec", "Lake", "build_session"]

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle by value so the few helpers that run in Python workers are serialised with their tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
