"""Check that each package layer imports only from itself and lower layers."""

import ast
from pathlib import Path

import pytest

import jetsieve

LAYERS = ["functions", "core", "sources", "operators", "models", "streaming", "plans"]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    allowed = tuple(f"jetsieve.{name}" for name in LAYERS[: LAYERS.index(layer) + 1])
    for path in (Path(jetsieve.__file__).parent / layer).glob("*.py"):
        imported = [
            node.module
            for node in ast.walk(ast.parse(path.read_text()))
            if isinstance(node, ast.ImportFrom)
        ]
        assert all(
            name.startswith(allowed) for name in imported if name.startswith("jetsieve")
        ), path
