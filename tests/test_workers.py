"""Functions reach Python workers that don't have the package."""

from __future__ import annotations

import base64
import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from larder.operators import neighbours


def test_functions_run_where_the_package_is_missing(tmp_path):
    point = pa.array([[{"id": 1, "x": 0.0}]])
    batch = pa.RecordBatch.from_arrays([pa.array([5]), point, pa.array([[{"id": 2, "x": 3.0}]])], names=["q", "q_points", "c_points"])
    sent = base64.b64encode(cloudpickle.dumps((neighbours._closest, batch))).decode()
    code = (
        "import base64, importlib.util, pickle, sys\n"
        "assert importlib.util.find_spec('larder') is None\n"
        "work, batch = pickle.loads(base64.b64decode(sys.stdin.read()))\n"
        "print([b.to_pylist() for b in work([batch])])\n"
    )
    done = subprocess.run([sys.executable, "-I", "-c", code], input=sent, cwd=tmp_path, capture_output=True, text=True, check=False)
    assert done.stdout.strip() == "[[{'id': 1, 'match': 2, 'distance': 9.0, 'q': 5}]]", done.stderr
