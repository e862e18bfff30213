"""Bundled configuration presets and the configuration file loader."""

import json
import tomllib
from pathlib import Path
from typing import Any

try:
    import yaml
except ImportError:
    yaml = None

PRESETS_DIR = Path(__file__).parent


def read_settings(path: Path | str) -> dict[str, Any]:
    """Load settings from a TOML, JSON or YAML file. YAML requires PyYAML."""
    path = Path(path)
    parsers = {".toml": tomllib.loads, ".json": json.loads}
    if yaml:
        parsers |= {".yaml": yaml.safe_load, ".yml": yaml.safe_load}
    if path.suffix.lower() not in parsers:
        raise ValueError(f"Cannot read {path}: expected one of {', '.join(parsers)}")
    return parsers[path.suffix.lower()](path.read_text(encoding="utf-8"))
