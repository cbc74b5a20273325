"""Saving and loading models together with their scalers.

A model folder holds the table ``saved_models`` and, for a forest, ``saved_trees``. Both are plain
Parquet, so trainers and scoring jobs share one format and any SQL client can inspect a model.
"""

import datetime as dt
import re
from collections.abc import Collection

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from seafret.ml.forest import ForestModel
from seafret.ml.logistic import LogisticModel
from seafret.ml.scaler import Scaler
from seafret.schemas import TABLE_SCHEMAS
from seafret.session import create_local_dataframe
from seafret.sources.inputs import read_table
from seafret.sources.versions import VersionLog

Model = LogisticModel | ForestModel

_VERSIONED_NAME = re.compile(r"(.+)_v([0-9]+)", re.DOTALL)


class ModelStore:
    """A versioned store of named models. Each save supersedes only the model with that name."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionLog(spark, root)

    def save(self, name: str, model: Model, **extra_metadata: object) -> int:
        """Save ``model`` with a timestamp and JSON-serialisable metadata; return its version."""
        folder = self._versions.new_folder()
        _write_model_folder(self._spark, f"{self._versions.root}/{folder}", name, model)
        metadata = {
            "folder": folder,
            "version": self._versions.newest_number() + 1,
            "trained_at": dt.datetime.now(dt.UTC).isoformat(),
            **extra_metadata,
        }
        return self._versions.publish({"models": self.details() | {name: metadata}})

    @property
    def newest_version(self) -> int:
        """The latest version number, or 0 if nothing has been saved."""
        return self._versions.newest_number()

    def details(self, version: int | None = None) -> dict[str, dict]:
        """Return each model's metadata as of ``version``, which defaults to the latest."""
        return (self._versions.record(version) or {}).get("models", {})

    def load(self, name: str, version: int | None = None) -> Model:
        """Load the model ``name`` as of ``version``, which defaults to the latest."""
        folder = self.details(version)[name]["folder"]
        return _read_model_folder(self._spark, f"{self._versions.root}/{folder}")[name]


def load_models(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    names: Collection[str] | None = None,
) -> dict[str, Model]:
    """Load models by name from a ``ModelStore`` or model folder, optionally filtered to ``names``.

    For a store, ``version`` selects the snapshot after that save. For a folder, it selects from
    ``list_servable_versions`` and models are keyed by family. An unknown version raises ValueError.
    """
    store = ModelStore(spark, path)
    if store.newest_version:
        if version is not None and not 1 <= version <= store.newest_version:
            raise ValueError(f"no model in {path} has version {version}")
        selected_names = (
            name
            for name in sorted(store.details(version))
            if names is None or name in names
        )
        return {name: store.load(name, version) for name in selected_names}
    if version is None:
        return _read_model_folder(spark, path, names)
    name_by_family = list_servable_versions(spark, path).get(version)
    if name_by_family is None:
        raise ValueError(f"no model in {path} has version {version}")
    name_by_family = {
        family: name
        for family, name in name_by_family.items()
        if names is None or family in names
    }
    models = _read_model_folder(spark, path, name_by_family.values())
    return {family: models[name] for family, name in name_by_family.items()}


def list_servable_versions(
    spark: SparkSession, folder: str
) -> dict[int, dict[str, str]]:
    """Map each version in a model folder to the name of the model to serve for each family.

    ``FAMILY_vN`` is version N of ``FAMILY``, and any other name is version 1 of its own family.
    Each family resolves to its highest version at or below the requested one.
    """
    saved_models = []
    for (name,) in (
        read_table(spark, folder, "saved_models").select("model_name").collect()
    ):
        match = _VERSIONED_NAME.fullmatch(name)
        saved_models.append(
            (int(match[2]), match[1], name) if match else (1, name, name)
        )
    snapshots, name_by_family = {}, {}
    for version, family, name in sorted(saved_models):
        snapshots[version] = name_by_family = name_by_family | {family: name}
    return snapshots


def probability_or_null(model: Model | None, array_column: str | None = None) -> Column:
    """Return the model's fog probability, or null if no model could be fitted."""
    return (
        lit(None).cast("double") if model is None else model.probability(array_column)
    )


def _write_model_folder(
    spark: SparkSession, folder: str, name: str, model: Model
) -> None:
    coefficients, intercept = (), 0.0
    if isinstance(model, ForestModel):
        model.trees.write.parquet(f"{folder}/saved_trees.parquet")
    else:
        coefficients = model.coefficients
        intercept = model.intercept
    scaler = model.scaler
    row = (name, scaler.features, scaler.means, scaler.scales, coefficients, intercept)
    model_df = create_local_dataframe(spark, [row], TABLE_SCHEMAS["saved_models"])
    model_df.write.parquet(f"{folder}/saved_models.parquet")


def _read_model_folder(
    spark: SparkSession, folder: str, names: Collection[str] | None = None
) -> dict[str, Model]:
    models_df = read_table(spark, folder, "saved_models")
    if names is not None:
        models_df = models_df.filter(col("model_name").isin(list(names)))
    models = {}
    for row in sorted(models_df.collect()):
        scaler = Scaler(tuple(row.features), tuple(row.means), tuple(row.scales))
        if row.coefficients:
            models[row.model_name] = LogisticModel(
                scaler, tuple(row.coefficients), row.intercept
            )
        else:
            models[row.model_name] = ForestModel(
                scaler, read_table(spark, folder, "saved_trees")
            )
    return models
