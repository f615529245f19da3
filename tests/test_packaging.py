"""Test that the core library imports without its optional subpackage."""

import subprocess
import sys
from pathlib import Path

import eventlake

IMPORT_CORE_SCRIPT = """
import importlib, pkgutil, sys
sys.modules["eventlake.llm"] = None
import eventlake
for module in pkgutil.walk_packages(eventlake.__path__, "eventlake."):
    if module.name not in ("eventlake.llm", "eventlake.__main__"):
        importlib.import_module(module.name)
"""


def test_core_modules_import_without_llm_subpackage():
    root = Path(eventlake.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", IMPORT_CORE_SCRIPT], cwd=root, check=True, timeout=120
    )
