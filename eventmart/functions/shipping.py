"""Ship Python functions that run inside Spark's Python workers by value.

The functions of a module registered here are serialised with their code, so the
workers need not have this package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
