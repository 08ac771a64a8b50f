"""Ship task-side Python code with the task itself.

Modules whose functions run inside Spark tasks (pandas batch functions) are
registered for by-value pickling, so executors need numpy and pandas but not
an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
