"""Load job definitions from files and substitute their variables."""

import json
import re
from collections.abc import Mapping
from pathlib import Path
from string import Template

try:
    import yaml
except ImportError:
    yaml = None

_SUFFIXES = (".json", ".yaml", ".yml")


def load_definitions(path: str | Path) -> list[dict]:
    """Load jobs from a JSON or YAML file, or recursively from a folder. Each file holds one job or a list of jobs."""
    root = Path(path)
    files = (
        sorted(file for file in root.rglob("*") if file.suffix in _SUFFIXES)
        if root.is_dir()
        else [root]
    )
    contents = [_parse_definition_file(file) for file in files]
    return [
        job
        for content in contents
        for job in (content if isinstance(content, list) else [content])
    ]


def _parse_definition_file(file: Path) -> dict | list:
    text = file.read_text(encoding="utf-8")
    if file.suffix == ".json":
        return json.loads(text)
    if yaml is None:
        raise RuntimeError(f"Reading {file} needs PyYAML")
    return yaml.safe_load(text)


def substitute_variables(definition, variables: Mapping[str, object]):
    """Return a copy with ``${name}`` substituted in all string values. ``$$`` or a lone ``$`` gives a literal ``$``."""
    match definition:
        case str():
            missing = {
                name
                for name in re.findall(r"\$\$|\$\{(\w+)\}", definition)
                if name and name not in variables
            }
            if missing:
                raise ValueError(f"No value for the variables {sorted(missing)}")
            return Template(definition).safe_substitute(variables)
        case Mapping():
            return {
                key: substitute_variables(value, variables)
                for key, value in definition.items()
            }
        case list() | tuple():
            return [substitute_variables(value, variables) for value in definition]
    return definition
