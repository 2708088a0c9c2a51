"""Predict each listing's fair price, price band (from its description) and slow-sale probability.

Each listing is represented as a bag of terms, such as ``city=arvo``, which is hashed into a fixed-size
feature vector. Model size is therefore independent of the number of car models, cities or dealers, and
null, invalid and unseen values need no special handling.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    rint,
    sqrt,
    when,
)

from forecourt.files import require_path_absent, require_disjoint_paths
from forecourt.functions.bands import DEFAULT_PRICE_BANDS
from forecourt.functions.numbers import is_positive
from forecourt.functions.text import STANDARD_TOKENIZER, normalise_name
from forecourt.operators.listings import SNAPSHOT_KEY, deduplicate_snapshots
from forecourt.plans.outcome import Outcome, job, publish
from forecourt.scratch import new_scratch_path, store
from forecourt.sources.sinks import require_format
from forecourt.sources.tables import read_as, read_listings, ensure_min_parallelism

_SOLVER_PARAMS = {"standardization": False, "tol": 1e-4}
# Hold out all snapshots of every fifth listing for evaluation. They are scored but excluded from training.
_HOLDOUT_MODULUS = 5


class Predictor(ABC):
    """Base class for models that predict the ``target`` column from the listing columns in ``inputs``.

    Terms are hashed into ``hashed_terms`` buckets, which should far outnumber the cities, dealers and models.
    The solver runs for at most ``iterations`` iterations over the training rows.
    """

    inputs: tuple[str, ...]
    target: str
    # Each label adds one example with near-zero weight, so fitting works with a missing class or empty input.
    prior_labels: tuple[float, ...]

    def __init__(self, hashed_terms: int = 1 << 16, iterations: int = 15):
        self.hashed_terms = hashed_terms
        self.iterations = iterations

    @abstractmethod
    def known_target(self) -> Column:
        """Return the observed target value, or null if it is unknown."""

    @abstractmethod
    def terms(self) -> Column:
        """Return the array of feature terms for a listing."""

    @abstractmethod
    def label(self) -> Column:
        """Return the target encoded as a numeric training label."""

    @abstractmethod
    def learner(self, num_training_rows: int) -> Estimator:
        """Build the estimator, with regularization that decreases as the training set grows."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the aliased prediction column, derived from the fitted model's output."""

    def fit_and_score(self, listings: DataFrame, model_path: str) -> DataFrame:
        """Fit a model, save it at ``model_path``, which must not exist, and score all rows with the saved model."""
        require_path_absent(listings.sparkSession, model_path)
        is_training_row = ~col("held_out") & col(self.target).isNotNull()
        materialized = store(
            self._examples(listings), training_rows=count_if(is_training_row)
        )
        examples = ensure_min_parallelism(materialized.frame)
        self._fit(
            examples.where(is_training_row), materialized.figures["training_rows"]
        ).save(model_path)
        return self._score(examples, model_path)

    def score(self, listings: DataFrame, model_path: str) -> DataFrame:
        """Score every snapshot with a previously saved model."""
        return self._score(self._examples(listings), model_path)

    def _examples(self, listings: DataFrame) -> DataFrame:
        is_held_out = col("listing_id") % _HOLDOUT_MODULUS == 0
        snapshots = deduplicate_snapshots(listings, *self.inputs)
        return snapshots.withColumns(
            {"held_out": is_held_out, self.target: self.known_target()}
        )

    def _fit(self, examples: DataFrame, num_training_rows: int) -> PipelineModel:
        training_data = examples.select(
            self.terms(), self.label().cast("double"), lit(1.0)
        )
        single_row = examples.sparkSession.range(1, numPartitions=1)
        priors = single_row.select(
            array(), explode(lit(list(self.prior_labels))), lit(1e-6)
        )
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=self.hashed_terms,
            binary=True,
        )
        estimator = self.learner(max(num_training_rows, 1)).setWeightCol("weight")
        return Pipeline(stages=[hashing_tf, estimator]).fit(
            training_data.union(priors).toDF("terms", "label", "weight")
        )

    def _score(self, examples: DataFrame, model_path: str) -> DataFrame:
        scored = PipelineModel.load(model_path).transform(
            examples.withColumn("terms", self.terms())
        )
        return scored.select(*SNAPSHOT_KEY, "held_out", self.target, self.prediction())


class FairPricePredictor(Predictor):
    """Ridge regression on log price, so model, age and mileage have multiplicative effects."""

    inputs = ("make_name", "model_name", "city", "year", "mileage", "price")
    target = "price"
    prior_labels = (10.0,)

    def known_target(self) -> Column:
        return when(is_positive("price"), col("price"))

    def terms(self) -> Column:
        return _car_feature_terms()

    def label(self) -> Column:
        return ln("price")

    def learner(self, num_training_rows: int) -> Estimator:
        return LinearRegression(
            regParam=1 / num_training_rows, maxIter=self.iterations, **_SOLVER_PARAMS
        )

    def prediction(self) -> Column:
        # Clamp the log price so that exp() neither overflows nor underflows to zero.
        return exp(least(greatest("prediction", lit(-700)), lit(700))).alias(
            "predicted_price"
        )


class TextBandPredictor(Predictor):
    """Naive Bayes on binary bag-of-words features, trained in a single pass."""

    inputs = ("description", "price")
    target = "band"
    prior_labels = (0.0, 1.0, 2.0)

    def known_target(self) -> Column:
        return DEFAULT_PRICE_BANDS.of("price")

    def terms(self) -> Column:
        return STANDARD_TOKENIZER.words("description")

    def label(self) -> Column:
        return array_position(lit(list(DEFAULT_PRICE_BANDS.labels)), col("band")) - 1

    def learner(self, num_training_rows: int) -> Estimator:
        return NaiveBayes(smoothing=0.5)

    def prediction(self) -> Column:
        return get(
            lit(list(DEFAULT_PRICE_BANDS.labels)), col("prediction").cast("int")
        ).alias("predicted_band")


class SlowSalePredictor(Predictor):
    """Logistic regression that outputs a calibrated probability of a slow sale."""

    inputs = (
        "make_name",
        "model_name",
        "city",
        "dealer_id",
        "year",
        "price",
        "mileage",
        "daysonmarket",
    )
    target = "is_slow"
    prior_labels = (0.0, 1.0)

    def __init__(self, slow_after_days: int = 60, **kwargs: int):
        super().__init__(**kwargs)
        self.slow_after_days = slow_after_days

    def known_target(self) -> Column:
        days = col("daysonmarket")
        return when(days >= 0, days > self.slow_after_days)

    def terms(self) -> Column:
        price_bin = when(is_positive("price"), rint(4 * ln("price")))
        return _car_feature_terms(dealer=col("dealer_id"), price=price_bin)

    def label(self) -> Column:
        return col("is_slow")

    def learner(self, num_training_rows: int) -> Estimator:
        return LogisticRegression(
            regParam=4 / num_training_rows, maxIter=self.iterations, **_SOLVER_PARAMS
        )

    def prediction(self) -> Column:
        return vector_to_array(col("probability"))[1].alias("slow_probability")


def _car_feature_terms(**extra_features: Column) -> Column:
    features = {
        "make": normalise_name("make_name"),
        "model": concat_ws(
            "|", normalise_name("make_name"), normalise_name("model_name")
        ),
        "city": normalise_name("city"),
        "year": col("year"),
        # Bins widen as mileage grows, since depreciation is steepest at low mileage.
        "mileage": when(is_positive("mileage"), rint(sqrt("mileage") / 25)),
        **extra_features,
    }
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


PREDICTORS = {
    "price": FairPricePredictor(),
    "band": TextBandPredictor(),
    "slow-sale": SlowSalePredictor(),
}


@job
def run_prediction(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    name: str,
    model_path: str,
    fit: bool = False,
    file_format: str = "json",
) -> Outcome:
    """Score a Parquet table of listings with a saved model, fitting it first if ``fit`` is true."""
    require_format(file_format)
    for path in (input_path, model_path):
        require_disjoint_paths(spark, path, output_path)
    predict = PREDICTORS[name].fit_and_score if fit else PREDICTORS[name].score
    return publish(
        predict(read_as(spark, input_path, "listings"), model_path),
        output_path,
        file_format,
    )


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair price for each snapshot from its make, model, city, year and mileage.

    Snapshots without a valid price are also scored. Use the ``held_out`` rows to measure out-of-sample error.
    """
    return FairPricePredictor().fit_and_score(
        read_listings(spark, data_dir), new_scratch_path(spark, "price_model")
    )


def band_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each snapshot's price band from its description, and include the actual band if known."""
    return TextBandPredictor().fit_and_score(
        read_listings(spark, data_dir), new_scratch_path(spark, "band_model")
    )


def slow_sale_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each snapshot's car is on the market for over 60 days."""
    return SlowSalePredictor().fit_and_score(
        read_listings(spark, data_dir), new_scratch_path(spark, "slow_sale_model")
    )
