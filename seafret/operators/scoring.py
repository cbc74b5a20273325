"""Score requests, what-if forms and archived evenings with saved models."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bround,
    col,
    count_distinct,
    element_at,
    explode,
    explode_outer,
    format_string,
    inline,
    isnull,
    lit,
    map_from_arrays,
    transform,
    when,
)

from seafret.functions.expressions import nested_literal
from seafret.functions.fog import predicts_fog
from seafret.functions.logic import all_not_null, first_null_column
from seafret.ml.dataset import feature_array
from seafret.ml.store import Model
from seafret.operators.requests import BAD_VALUE
from seafret.schemas import EVENING_KEY, FEATURES, FOREST, FORM_INPUTS, LABEL, LOGISTIC

PROBABILITY_DECIMALS = 4
ERROR_COLUMNS = ("error_kind", "failed_field", "error")

# More models than this would exceed the size limit of whole-stage code generation.
_MODELS_PER_PASS = 16
_VERSION_MODELS_SCHEMA = "array<struct<version: int, lineup: map<string, string>>>"

# The what-if form assumes steady weather on a November night after a foggy evening. Each feature
# missing from the form is imputed from the named input column or with a constant.
_FORM_IMPUTATIONS = {
    "temp_c_lag_1hr": "temp_c",
    "humidity_lag_1hr": "humidity_percent",
    "visibility_lag_1hr": "visibility_km",
    "temp_delta_1hr": 0.0,
    "humidity_delta_1hr": 0.0,
    "visibility_delta_1hr": 0.0,
    "temp_avg_3hr": "temp_c",
    "humidity_avg_3hr": "humidity_percent",
    "visibility_avg_3hr": "visibility_km",
    "is_night": 1.0,
    "month": 11.0,
    "temp_c_7pm_yesterday": "temp_c",
    "dewpoint_c_7pm_yesterday": "dewpoint_c",
    "humidity_7pm_yesterday": "humidity_percent",
    "visibility_7pm_yesterday": "visibility_km",
    "is_foggy_at_7pm_yesterday": 1.0,
}


def round_probability(probability: Column) -> Column:
    """Round a probability half-even to four decimal places, aliased as ``probability_of_fog``."""
    return bround(probability, PROBABILITY_DECIMALS).alias("probability_of_fog")


def answer_requests(
    validated: DataFrame, models: Mapping[str, Model], carry: Sequence[str] = ()
) -> DataFrame:
    """Score each valid request with its requested model, passing validation errors through."""
    missing = [name for name in (LOGISTIC, FOREST) if name not in models]
    if missing:
        raise ValueError(
            f"requests may ask for {' and '.join(missing)}, which is not saved"
        )
    model_name = col("model_name")
    logistic_score = when(
        model_name == LOGISTIC, models[LOGISTIC].probability("features")
    )
    score = round_probability(
        logistic_score.otherwise(models[FOREST].probability("for_forest"))
    )
    # Python UDFs run on every row regardless of any enclosing condition, so mask the input.
    masked = validated.withColumn(
        "for_forest", when(model_name == FOREST, col("features"))
    )
    return masked.select("request_id", *carry, model_name, score, *ERROR_COLUMNS)


def score_forms(forms: DataFrame, model: Model) -> DataFrame:
    """Score and deduplicate submitted forms.

    Each row has either the probability, as a number and as text, or the form's first null field.
    """
    score = round_probability(when(all_not_null(FORM_INPUTS), model.probability()))
    probability = col("probability_of_fog")
    percent_text = when(
        probability.isNotNull(), format_string("%.2f%%", probability * 100)
    )
    return (
        impute_form_features(_filter_submitted_forms(forms))
        .select("form_id", score, first_null_column(FORM_INPUTS).alias("failed_field"))
        .distinct()
        .select(
            "form_id", probability, percent_text.alias("percent_text"), "failed_field"
        )
    )


def score_across_versions(
    validated: DataFrame,
    forms: DataFrame,
    models: Mapping[str, Model],
    version_models: Mapping[int, Mapping[str, str]],
) -> DataFrame:
    """Score each request and submitted form under every version.

    ``version_models`` maps each version to its model name for each model family.
    """
    first_null_field = first_null_column(FORM_INPUTS)
    inputs = validated.select(
        lit("request").alias("source"),
        col("request_id").alias("input_id"),
        col("model_name").alias("family"),
        *("features", "error_kind", "failed_field"),
    ).union(
        impute_form_features(_filter_submitted_forms(forms)).select(
            lit("form"),
            "form_id",
            lit(LOGISTIC),
            when(first_null_field.isNull(), feature_array()),
            when(first_null_field.isNotNull(), BAD_VALUE),
            first_null_field,
        )
    )
    families = {
        names[f]: f
        for names in version_models.values()
        for f in (LOGISTIC, FOREST)
        if f in names
    }
    masked = {f: when(col("family") == f, col("features")) for f in (LOGISTIC, FOREST)}
    scores = array(
        *(models[name].probability(family) for name, family in families.items())
    )
    versions = [
        {"version": version, "lineup": names}
        for version, names in version_models.items()
    ]
    served_by = when(isnull("error_kind"), col("lineup")[col("family")])
    return (
        inputs.withColumns(masked)
        .select(*inputs.drop("features").columns, scores.alias("scores"))
        .distinct()
        .select("*", inline(nested_literal(versions, _VERSION_MODELS_SCHEMA)))
        .select(
            *("source", "input_id", "version"),
            served_by.alias("served_by"),
            round_probability(
                map_from_arrays(lit(list(families)), "scores")[served_by]
            ),
            *("error_kind", "failed_field"),
        )
    )


def compute_humidity_sensitivity(
    forms: DataFrame, models: Mapping[str, Model], humidities: Sequence[int]
) -> DataFrame:
    """Compute each model's mean probability over the complete forms at each given humidity."""
    fixed_inputs = [name for name in FORM_INPUTS if name != "humidity_percent"]
    scenarios = (
        _filter_submitted_forms(forms)
        .filter(all_not_null(FORM_INPUTS))
        .groupBy(*fixed_inputs)
        .agg(count_distinct("form_id").alias("n"))
        .withColumn("humidity_percent", explode(lit(list(humidities))))
        # Size the scoring tasks by the exploded rows rather than by the much smaller input.
        .hint("rebalance")
    )
    n, probability = col("n"), col("probability")
    return (
        score_by_model(
            impute_form_features(scenarios), models, ["humidity_percent", "n"]
        )
        .groupBy("model_name", "humidity_percent")
        .agg(
            F.sum(n).alias("n_forms"),
            (F.sum(n * probability) / F.sum(n)).alias("mean_probability"),
            F.sum(when(predicts_fog(probability), n).otherwise(0)).alias("n_foggy"),
        )
    )


def impute_form_features(forms: DataFrame) -> DataFrame:
    """Impute the 16 features that the form does not collect."""
    rules = _FORM_IMPUTATIONS.items()
    return forms.withColumns(
        {n: col(v) if isinstance(v, str) else lit(v) for n, v in rules}
    )


def score_evenings(evenings: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score each evening that has all 24 features with every model. The label may be null."""
    complete_df = evenings.filter(all_not_null(FEATURES))
    return score_by_model(complete_df, models, [*EVENING_KEY, LABEL]).select(
        *EVENING_KEY,
        "model_name",
        "probability",
        predicts_fog(col("probability")).cast("int").alias("prediction"),
        col(LABEL).cast("int").alias("label"),
    )


def explain_evenings(evenings: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return every model's probability and explanation for each evening with all 24 features."""
    complete_df = evenings.filter(all_not_null(FEATURES))
    explanations = (
        complete_df.select(
            *EVENING_KEY,
            lit(name).alias("model_name"),
            model.probability().alias("probability"),
            model.explanation().alias("why"),
        ).select(*EVENING_KEY, "model_name", "probability", "why.*")
        for name, model in models.items()
    )
    magnitudes = transform("contributions", lambda contribution: F.abs(contribution))
    top_position = array_position(magnitudes, array_max(magnitudes)).cast("int")
    top_feature = element_at(nested_literal(FEATURES, "array<string>"), top_position)
    return reduce(DataFrame.unionByName, explanations).withColumn(
        "top_feature", top_feature
    )


def forecast_evenings(evenings: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return each evening's label with both served models' scores or its first null feature."""
    return evenings.withColumn(
        "features", when(all_not_null(FEATURES), feature_array())
    ).select(
        *EVENING_KEY,
        LABEL,
        round_probability(models[LOGISTIC].probability("features")).alias(
            "logistic_probability"
        ),
        round_probability(models[FOREST].probability("features")).alias(
            "forest_probability"
        ),
        first_null_column(FEATURES).alias("failed_field"),
    )


def score_by_model(
    df: DataFrame, models: Mapping[str, Model], carry: Sequence[str]
) -> DataFrame:
    """Return the ``carry`` columns, ``model_name`` and ``probability`` per input row and model."""

    def score_batch(offset: int) -> DataFrame:
        batch = dict(list(models.items())[offset : offset + _MODELS_PER_PASS])
        scored = df.select(*carry, build_probability_map(batch).alias("scores"))
        # For a plain explode Spark adds a filter on the map's size, which would score rows twice.
        return scored.select(
            *carry, explode_outer("scores").alias("model_name", "probability")
        )

    return reduce(
        DataFrame.union, map(score_batch, range(0, len(models) or 1, _MODELS_PER_PASS))
    )


def build_probability_map(
    models: Mapping[str, Model], features_col: str | None = None
) -> Column:
    """Build a map column from each model's name to its probability for the row."""
    probabilities = array(
        *(model.probability(features_col) for model in models.values())
    )
    return map_from_arrays(lit(list(models)), probabilities)


def _filter_submitted_forms(forms: DataFrame) -> DataFrame:
    return forms.filter(col("n_clicks") != 0)
