"""Streaming model retraining with champion/challenger selection of the serving version."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, max_by, xxhash64

from seafret.ml.dataset import count_by_class, select_complete_rows, in_stable_holdout
from seafret.ml.forest import grow_forest
from seafret.ml.logistic import fit_logistic
from seafret.ml.store import Model, ModelStore, probability_or_null
from seafret.operators import metrics, scoring
from seafret.schemas import FOREST, LOGISTIC, TRAINING_COLUMNS
from seafret.session import run_concurrently, create_local_dataframe
from seafret.sources.incremental import get_time_partitioned_table
from seafret.sources.tables import Workspace
from seafret.upkeep import IncrementalTrainingTable

log = logging.getLogger(__name__)

PENDING = "pending"

_INCUMBENT = "incumbent"
_VERSION_SCHEMA = (
    "version int, model_name string, trained_at timestamp, trained_through date, "
    "n_evenings bigint, auc double, is_serving boolean, evenings_digest string"
)


class Retrainer:
    """Maintains the training table, saves model versions and selects the one to serve."""

    def __init__(self, workspace: Workspace):
        self.history = get_time_partitioned_table(workspace, "received_readings")
        self.versions = workspace.table("model_versions")
        self._spark = workspace.spark
        self._training = IncrementalTrainingTable(workspace, "retraining_evenings")
        self._store = ModelStore(workspace.spark, workspace.path("retrained_models"))
        self._settled_folders = None

    def add_readings(self, readings: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch and retrain if it adds or changes any complete evening."""
        self.history.append(
            readings.withColumn("load", lit(batch_id).cast("bigint")), batch_id
        )
        self._training.apply_loads(
            self.history.read(), lambda n: col("load") < n, batch_id + 1
        )
        folders = self._training.table.folders()
        if folders != self._settled_folders:
            evenings = select_complete_rows(self._training.table.read())
            digest = F.hex(bit_xor(xxhash64(*TRAINING_COLUMNS)))
            n_evenings, last_date, digest = evenings.agg(
                count("*"), F.max("local_date"), digest
            ).first()
            if digest != self._digest_at_last_fit():
                self._retrain(evenings, n_evenings, last_date, digest)
        self._settled_folders = folders

    def answer(self, validated_df: DataFrame) -> DataFrame:
        """Score requests with the serving version, regardless of the model they specify.

        Valid requests are marked ``PENDING`` if no model has been trained yet.
        """
        serving = self._serving()
        model = serving and self._store.load(serving.model_name, serving.version)
        if not serving:
            validated_df = validated_df.fillna(
                {"error_kind": PENDING, "error": "No model is trained yet"}
            )
        return validated_df.select(
            "request_id",
            "received_at",
            lit(serving and serving.model_name).cast("string").alias("model_name"),
            lit(serving and serving.version).cast("int").alias("model_version"),
            lit(serving and serving.auc).cast("double").alias("model_auc"),
            lit(serving and serving.trained_through)
            .cast("date")
            .alias("trained_through"),
            scoring.round_probability(probability_or_null(model, "features")),
            *scoring.ERROR_COLUMNS,
        )

    def _digest_at_last_fit(self) -> str | None:
        if not self.versions.exists():
            return None
        return self.versions.read().agg(max_by("evenings_digest", "version")).first()[0]

    def _serving(self) -> Row | None:
        return (
            self.versions.read().filter("is_serving").first()
            if self.versions.exists()
            else None
        )

    def _retrain(
        self, df: DataFrame, n_evenings: int, last_date: dt.date, digest: str
    ) -> None:
        """Fit both classifiers and evaluate them against the serving version.

        Holdout membership is stable, so all three models are compared on unseen rows. The serving
        version's recorded AUC is ignored because it comes from an older, smaller holdout.
        """
        train = df.filter(~in_stable_holdout())
        holdout = df.filter(in_stable_holdout())
        if 0 in count_by_class(holdout):
            return
        (logistic,), forest = run_concurrently(
            self._spark, [partial(fit_logistic, train), partial(grow_forest, train)]
        )
        if logistic is None:
            return
        challengers = {LOGISTIC: logistic, FOREST: forest.as_table(self._spark)}
        candidates = dict(challengers)
        if serving := self._serving():
            candidates[_INCUMBENT] = self._store.load(
                serving.model_name, serving.version
            )
        aucs = _compute_aucs(holdout, candidates)
        best_name = max(aucs, key=aucs.get)
        log.info(
            "retrained on %d evenings: AUC %s, serving %s", n_evenings, aucs, best_name
        )

        now, entries = dt.datetime.now(dt.UTC), []
        for name, model in challengers.items():
            # Check the digest so that a batch replayed after a failure does not save duplicates.
            if self._store.details().get(name, {}).get("digest") != digest:
                self._store.save(
                    name, model, auc=aucs[name], n_evenings=n_evenings, digest=digest
                )
            version = self._store.details()[name]["version"]
            entries.append(
                (
                    version,
                    name,
                    now,
                    last_date,
                    n_evenings,
                    aucs[name],
                    name == best_name,
                    digest,
                )
            )
        versions = create_local_dataframe(self._spark, entries, _VERSION_SCHEMA)
        if serving:
            still_serving = col("is_serving") & lit(best_name == _INCUMBENT)
            versions = versions.unionByName(
                self.versions.read().withColumn("is_serving", still_serving)
            )
        self.versions.store(versions.coalesce(1))


def _compute_aucs(holdout: DataFrame, models: dict[str, Model]) -> dict[str, float]:
    scored = holdout.select(
        "label", *(m.probability().alias(name) for name, m in models.items())
    )
    metrics_df = metrics.evaluate_probability_columns(
        scored, {name: name for name in models}
    )
    auc_by_model = dict(metrics_df.select("model_name", "auc").collect())
    return {name: auc_by_model[name] for name in models}
