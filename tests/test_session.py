"""The package as one zip file, as ``--py-files`` ships it."""

import os
import subprocess
import sys

from kestrel.session import ship_package


def test_the_jobs_import_from_a_zip(spark, tmp_path):
    path = ship_package(spark, str(tmp_path / "kestrel.zip"))
    code = (
        "import pkgutil, importlib, kestrel; "
        "[importlib.import_module(m.name) for m in pkgutil.walk_packages(kestrel.__path__, 'kestrel.') if not m.name.endswith('__main__')]; "
        "print(kestrel.__file__)"
    )
    found = subprocess.run(
        [sys.executable, "-c", code], cwd=tmp_path, env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True, check=True
    )
    assert found.stdout.startswith(path)
