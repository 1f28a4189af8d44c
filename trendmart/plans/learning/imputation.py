"""Impute missing genders and ages from users' searches.

Both models are linear in the square roots of a user's trend shares, with a ridge penalty weighted
like one training example. In cross-validation on training users, these features outperformed raw
shares, log counts and binary indicators.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.people import FEMALE, MALE, calendar_age
from trendmart.operators.frames import values_frame
from trendmart.operators.searches import earliest_date_per_user, unambiguous_genders
from trendmart.plans.learning.evaluation import HOLDOUT_EVERY, report_metrics
from trendmart.plans.learning.interests import (
    ProfileVectorizer,
    build_interest_profiles,
)
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.sources.tables import STAGED_DAY, read_tables
from trendmart.storage import StoragePath

TABLES = ("staged_requested", "staged_contains", "staged_users")
MIN_AGE, MAX_AGE = 10, 100
# Approximate standard deviation of ages. LinearRegression divides its penalty by the label stddev.
_AGE_SPREAD = 15.0
_PRIOR_WEIGHT = 0.001


def estimate_genders(
    searches: DataFrame, listings: DataFrame, users: DataFrame, root: StoragePath
) -> DataFrame:
    """Predict the gender of each user who searched for a listed text.

    Returns each user's data split, ``male_probability`` and predicted gender code.
    """
    labelled = unambiguous_genders(users).withColumn(
        "label", (F.col("gender_id") == MALE).cast("double")
    )

    def build_estimator(reg_param: float) -> Estimator:
        return LogisticRegression(
            family="binomial",
            regParam=reg_param,
            standardization=False,
            weightCol="weight",
            tol=1e-4,
        )

    scored = _fit_and_predict(
        _build_examples(searches, listings, labelled),
        build_estimator,
        (0, 1),
        root / "models" / "gender",
    )
    probability = vector_to_array(F.col("probability"))[1]
    predictions = scored.withColumns(
        {
            "male_probability": probability,
            "predicted_gender_id": F.when(probability >= 0.5, MALE).otherwise(FEMALE),
        }
    )
    report_metrics(
        root,
        "gender",
        predictions.filter(F.col("user_group") == "test"),
        test_users=F.count(F.lit(1)),
        accuracy=F.avg(
            (F.col("predicted_gender_id") == F.col("gender_id")).cast("int")
        ),
    )
    return predictions.select(
        "user_id", "user_group", "male_probability", "predicted_gender_id"
    )


def impute_user_gender(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Estimate gender from searches, for users whose label is missing or unusable.

    Users are split into ``train``, ``test`` and ``unlabelled``. The model and its accuracy are
    saved.
    """
    return estimate_genders(
        *read_tables(spark, data_dir, *TABLES),
        resolve_output_folder(spark, output_root)
    )


def estimate_ages(
    searches: DataFrame,
    listings: DataFrame,
    users: DataFrame,
    root: StoragePath,
    as_of: date,
) -> DataFrame:
    """Predict the age of each user who searched for a listed text.

    Returns each user's data split, ``known_age`` (null if implausible) and predicted age.
    """
    age = calendar_age("birthdate", as_of)
    known_age = F.when(age.between(MIN_AGE, MAX_AGE), age)
    labelled = earliest_date_per_user(users, "birthdate").withColumns(
        {"known_age": known_age, "label": known_age.cast("double")}
    )
    examples = _build_examples(searches, listings, labelled)

    def build_estimator(reg_param: float) -> Estimator:
        return LinearRegression(
            regParam=reg_param * _AGE_SPREAD, standardization=False, weightCol="weight"
        )

    scored = _fit_and_predict(
        examples, build_estimator, (MIN_AGE, MAX_AGE), root / "models" / "age"
    )
    predictions = scored.withColumn(
        "predicted_age",
        F.least(F.greatest("prediction", F.lit(MIN_AGE)), F.lit(MAX_AGE)),
    )
    (mean_age,) = (
        examples.filter(F.col("user_group") == "train").agg(F.avg("label")).first()
    )
    report_metrics(
        root,
        "age",
        predictions.filter(F.col("user_group") == "test"),
        test_users=F.count(F.lit(1)),
        mean_absolute_error=F.avg(F.abs(F.col("known_age") - F.col("predicted_age"))),
        baseline_error=F.avg(F.abs(F.col("known_age") - F.lit(mean_age))),
    )
    return predictions.select("user_id", "user_group", "known_age", "predicted_age")


def impute_user_age(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = STAGED_DAY,
) -> DataFrame:
    """Estimate age from searches, for users whose birthdate is missing or implausible."""
    return estimate_ages(
        *read_tables(spark, data_dir, *TABLES),
        resolve_output_folder(spark, output_root),
        as_of
    )


def _build_examples(
    searches: DataFrame, listings: DataFrame, labelled: DataFrame
) -> DataFrame:
    is_held_out = F.col("user_id") % HOLDOUT_EVERY == 0
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return materialize(
        build_interest_profiles(searches, listings)
        .join(labelled, "user_id")
        .withColumn("user_group", split)
    )


def _fit_and_predict(
    examples: DataFrame,
    build_estimator: Callable[[float], Estimator],
    label_range: tuple[int, int],
    model_dir: StoragePath,
) -> DataFrame:
    """Fit on the training split, save the model, then reload it and score all users."""
    training = examples.filter(F.col("user_group") == "train").select(
        "user_id", "profile", "label", F.lit(1.0).alias("weight")
    )
    vectorizer = ProfileVectorizer.fit(training)
    # Two low-weight pseudo-examples at the bounds of the label range keep the fit well-defined with
    # few or no labels.
    prior = values_frame(
        model_dir.spark,
        [(label, _PRIOR_WEIGHT) for label in label_range],
        "label double, weight double",
    )
    prior = prior.withColumn("profile", F.create_map().cast("map<bigint,double>"))
    model = build_estimator(1 / (training.count() + 1)).fit(
        vectorizer.with_features(
            training.unionByName(prior, allowMissingColumns=True), F.sqrt
        )
    )

    model.write().overwrite().save(str(model_dir / "model"))
    vectorizer.save(model_dir / "axes")
    features = ProfileVectorizer.load(model_dir / "axes").with_features(
        examples, F.sqrt
    )
    return type(model).load(str(model_dir / "model")).transform(features)
