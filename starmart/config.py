"""TOML deployment configuration: source file locations, storage zones and target warehouses.

``${NAME}`` in a string value expands to an environment variable, which keeps secrets out of the file.
"""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from starmart.plans.ingest import DatasetSource, manual_deliveries, uploaded_deliveries
from starmart.plans.legacy import LEGACY_TABLE_NAMES
from starmart.schemas import HEADERS
from starmart.sources.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    TableStore,
)
from starmart.sources.text_files import TextFolder
from starmart.warehouse.loading import TargetLayout, LoadMode, Target

NAMING_CONVENTIONS = {"manual": manual_deliveries, "uploaded": uploaded_deliveries}
LAYOUTS = {"legacy": TargetLayout(LEGACY_TABLE_NAMES, HEADERS)}
STORE_KINDS = {
    "folder": FolderStore,
    "catalog": CatalogStore,
    "connector": ConnectorStore,
}


class ConfigError(ValueError):
    """Raised for missing or invalid settings in a deployment file or in job options."""


@dataclass(frozen=True)
class Deployment:
    """The input and output locations of a pipeline run."""

    deliveries: list[DatasetSource]
    raw: TableStore
    transformed: TableStore
    targets: list[Target]
    # Whether to include undeclared columns from the master files in the dimension tables.
    extra_columns: bool = False


def read_deployment(spark: SparkSession, path: str | Path) -> Deployment:
    """Parse a deployment file without accessing any data or opening connections."""
    try:
        return _build_deployment(
            spark,
            **_expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8"))),
        )
    except KeyError as error:
        raise ConfigError(f"{path}: {error} is unknown or not set.") from error
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error


def _build_deployment(
    spark: SparkSession,
    deliveries: dict,
    raw: dict,
    transformed: dict,
    targets: dict | None = None,
    extra_columns: bool = False,
) -> Deployment:
    return Deployment(
        _build_deliveries(**deliveries),
        _build_store(spark, **raw),
        _build_store(spark, **transformed),
        [
            _build_target(spark, name, **target_config)
            for name, target_config in (targets or {}).items()
        ],
        extra_columns,
    )


def _build_deliveries(
    folder: str,
    code_list_folder: str | None = None,
    naming: str = "uploaded",
    patterns: Mapping | None = None,
) -> list[DatasetSource]:
    sources = NAMING_CONVENTIONS[naming](
        TextFolder(folder), TextFolder(code_list_folder or folder)
    )
    sources_by_dataset = {source.dataset.name: source for source in sources}
    for dataset, pattern in (patterns or {}).items():
        sources_by_dataset[dataset] = replace(
            sources_by_dataset[dataset], pattern=pattern
        )
    return list(sources_by_dataset.values())


def _build_store(
    spark: SparkSession, kind: str = "folder", **store_options: Any
) -> TableStore:
    return STORE_KINDS[kind](spark, **store_options)


def _build_target(
    spark: SparkSession,
    name: str,
    mode: str,
    store: dict,
    edw: dict | None = None,
    layout: str | dict | None = None,
    hold_short_loads: bool = False,
) -> Target:
    if layout is not None:
        layout = LAYOUTS[layout] if isinstance(layout, str) else TargetLayout(**layout)
    stores = (_build_store(spark, **store), _build_store(spark, **edw) if edw else None)
    return Target(name, LoadMode(mode), *stores, layout, hold_short_loads)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
