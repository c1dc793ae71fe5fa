"""Check that packages do not import from higher layers."""

import ast
from pathlib import Path

import pytest

import tradeassay

PACKAGE = Path(tradeassay.__file__).parent
LAYERS = [
    "functions",
    "scaling",
    "sources",
    "operators",
    "ml",
    "stores",
    "streaming",
    "plans",
]


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_higher_layers(layer):
    higher_layers = tuple(
        f"tradeassay.{name}" for name in [*LAYERS[LAYERS.index(layer) + 1 :], "llm"]
    )
    for module in (PACKAGE / layer).rglob("*.py"):
        for node in ast.walk(ast.parse(module.read_text(encoding="utf-8"))):
            if isinstance(node, ast.ImportFrom):
                assert not node.module.startswith(higher_layers), module
