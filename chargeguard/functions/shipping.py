"""Ship worker-side code with the tasks that use it.

Pandas UDFs and grouped-map functions run in Python workers on the
executors.  Functions from an importable module are normally pickled by
reference, which requires the package to be installed on every executor.
Modules that hold such code register themselves here so that their
functions travel by value with each task instead; only NumPy, pandas and
PyArrow are needed on the workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
