"""Fatality risk of a person, learnt from vehicle and person attributes.

A logistic regression (Spark ML, trained with distributed L-BFGS) on hashed
attribute labels and a few numbers: however many labels occur, none are
gathered, and the model has :data:`HASHED_FEATURES` weights.  Outcome columns (injury and
death counts, severity, death time, transport details) are never features.
Persons of crashes with an even id train the model; persons of crashes with
an odd id are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions.expressions import age_years, damage_level, normalize_label
from crashframe.schema import PERSON_KEY, UNIT_KEY

# Person attributes used as categorical features.
PERSON_CATEGORIES = (
    "prsn_type_id",
    "prsn_occpnt_pos_id",
    "prsn_gndr_id",
    "prsn_ethnicity_id",
    "prsn_ejct_id",
    "prsn_rest_id",
    "prsn_airbag_id",
    "prsn_helmet_id",
    "prsn_sol_fl",
    "prsn_alc_rslt_id",
    "prsn_drg_rslt_id",
    "drvr_drg_cat_1_id",
    "drvr_lic_type_id",
    "drvr_lic_cls_id",
)
# Unit attributes used as categorical features.
UNIT_CATEGORIES = (
    "unit_desc_id",
    "veh_body_styl_id",
    "veh_make_id",
    "veh_hnr_fl",
    "first_harm_evt_inv_id",
    "contrib_factr_1_id",
    "contrib_factr_2_id",
    "veh_trvl_dir_id",
    "fin_resp_type_id",
)
NUMERIC_FEATURES = ("age", "age_known", "worst_damage", "damage_known")
#: Length of the feature vector; a few thousand labels seldom share a place in it.
HASHED_FEATURES = 1 << 14


def _label_hash(column: str) -> Column:
    """A number for the label, NULL without one.  Numbers, unlike texts, keep Spark's hash aggregate."""
    label = normalize_label(column)
    return F.max(F.when(label.isNotNull(), F.xxhash64(label))).alias(column)


def person_features(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row per person key: label, categorical and numeric features.

    Repeated or amended rows of a person or unit are folded with ``max`` so
    every key yields exactly one, repeatable feature row.
    """
    people = persons.groupBy(*PERSON_KEY).agg(
        F.max(F.coalesce(normalize_label("prsn_injry_sev_id") == "KILLED", F.lit(False)))
        .cast("double")
        .alias("label"),
        F.max(age_years("prsn_age")).alias("_age"),
        *[_label_hash(c) for c in PERSON_CATEGORIES],
    )
    worst = F.greatest(damage_level("veh_dmag_scl_1_id"), damage_level("veh_dmag_scl_2_id"))
    vehicles = units.groupBy(*UNIT_KEY).agg(
        F.max(worst).alias("_damage"),
        *[_label_hash(c) for c in UNIT_CATEGORIES],
    )
    joined = people.join(vehicles, list(UNIT_KEY), "left")
    return joined.withColumns(
        {
            "age": F.coalesce(F.col("_age").cast("double"), F.lit(0.0)),
            "age_known": F.col("_age").isNotNull().cast("double"),
            "worst_damage": F.coalesce(F.col("_damage").cast("double"), F.lit(0.0)),
            "damage_known": F.col("_damage").isNotNull().cast("double"),
        }
    ).drop("_age", "_damage")


def risk_pipeline(max_iter: int = 50, reg_param: float = 0.05) -> Pipeline:
    categories = list(PERSON_CATEGORIES + UNIT_CATEGORIES)
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=[*categories, *NUMERIC_FEATURES],
                outputCol="features",
                numFeatures=HASHED_FEATURES,
                categoricalCols=categories,
            ),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param
            ),
        ]
    )


def fatality_risk_scores(persons: DataFrame, units: DataFrame) -> DataFrame:
    """crash_id, unit_nbr, prsn_nbr, risk for persons of odd crash ids.

    The model is fitted on persons of even crash ids; ``risk`` is the
    predicted probability of death.
    """
    # Written once to the checkpoint folder: the optimiser and the
    # scoring pass then read stored rows instead of recomputing the
    # per-person and per-unit aggregates and their join.
    features = person_features(persons, units).checkpoint(eager=True)
    train = features.where(F.col("crash_id") % 2 == 0)
    score = features.where(F.col("crash_id") % 2 != 0)
    model = risk_pipeline().fit(train)
    return model.transform(score).select(
        *PERSON_KEY, vector_to_array("probability")[1].alias("risk")
    )
