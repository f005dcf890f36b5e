"""Model versions: read from a registry table, fit, save, reload, score.

A registry is a small table with one row per model version: ``version``,
``model_name``, ``stage``, ``registered_at``, ``intercept``,
``feature_names``, ``coefficients`` and ``threshold``. Its rows are model
metadata, a handful per model, and are the only thing read to the driver.

Fitting uses MLlib's logistic regression (L-BFGS over the executors). A
fitted model is saved as an MLlib pipeline under ``<root>/<name>/<version>``
and registered by appending its weights to ``<root>/registry``. Versions are
immutable folders; "latest" is resolved through the registry as the highest
version, so saving never overwrites an earlier model.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txguard.functions.scoring import LinearModel
from txguard.functions.time import parse_utc
from txguard.schemas import MODEL_FEATURES, MODEL_NAME

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def models_from_registry(registry: DataFrame, model_name: str = MODEL_NAME) -> dict[int, LinearModel]:
    """All versions of ``model_name`` in a registry table, by version number."""
    rows = registry.where(F.col("model_name") == model_name).select(*[f.name for f in REGISTRY_SCHEMA.fields]).collect()
    return {
        r["version"]: LinearModel(
            version=int(r["version"]),
            intercept=float(r["intercept"]),
            feature_names=tuple(r["feature_names"]),
            coefficients=tuple(float(c) for c in r["coefficients"]),
            threshold=float(r["threshold"]),
            model_name=r["model_name"],
            stage=r["stage"],
        )
        for r in rows
    }


def model_version(registry: DataFrame, version: int, model_name: str = MODEL_NAME) -> LinearModel:
    """One version; no other row of the registry leaves the executors."""
    models = models_from_registry(registry.where(F.col("version") == version), model_name)
    if version not in models:
        raise KeyError(f"model version {version} is not registered")
    return models[version]


def production_model(registry: DataFrame, model_name: str = MODEL_NAME) -> LinearModel:
    """The version whose stage is ``production``, the newest if there are several."""
    models = models_from_registry(registry.where(F.col("stage") == "production"), model_name)
    if not models:
        raise KeyError(f"no version of {model_name} is in production")
    return models[max(models)]


def score(df: DataFrame, model: LinearModel, prefix: str = "") -> DataFrame:
    """Add ``margin``, ``p_fraud`` and ``prediction`` of one model version."""
    return df.select("*", *model.score_columns(prefix))


def assemble_features(df: DataFrame, features: list[str] = MODEL_FEATURES, keep=("transaction_id",)) -> DataFrame:
    """Pack the model inputs into one vector, as a list of doubles.

    Uses MLlib's ``VectorAssembler`` with ``handleInvalid="error"``: a null
    feature fails the job instead of turning into a silent default.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    return assembler.transform(df.select(*keep, *features)).select(
        *keep, vector_to_array("_features").alias("features")
    )


@dataclass
class FittedModel:
    pipeline: PipelineModel
    weights: LinearModel


def fit_classifier(
    train: DataFrame,
    features: list[str] = MODEL_FEATURES,
    label: str = "tx_fraud",
    max_iter: int = 100,
    tol: float = 1e-6,
    threshold: float = 0.5,
    partitions: int | None = None,
    penalty: float = 0.0,
) -> FittedModel:
    """Fit a logistic regression with an intercept.

    It minimizes the mean log-loss plus ``penalty`` / 2 times the sum of squares
    of the coefficients, each times its feature's standard deviation; the
    intercept is free.

    Coefficients come back on the raw feature scale. Pass a stored or
    checkpointed ``train`` table: the optimizer scans it once per iteration.
    Rows with an infinite feature are left out, as no finite model fits them;
    ``partitions`` packs a small input into fewer tasks per iteration.
    """
    finite = [F.abs(F.col(f).cast("double")) < float("inf") for f in features]
    train = train.where(reduce(Column.__and__, finite))
    if partitions:
        train = train.coalesce(partitions)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=penalty,
        elasticNetParam=0.0,
        tol=tol,
        threshold=threshold,
        fitIntercept=True,
        standardization=True,
    )
    data = train.select(*features, F.col(label).cast("double").alias("label"))
    pipeline = Pipeline(stages=[assembler, lr]).fit(data)
    lrm = pipeline.stages[-1]
    weights = LinearModel(
        version=0,
        intercept=float(lrm.intercept),
        feature_names=tuple(features),
        coefficients=tuple(float(c) for c in lrm.coefficients.toArray()),
        threshold=threshold,
    )
    return FittedModel(pipeline, weights)


def log_loss(model: LinearModel, label: str = "tx_fraud") -> Column:
    """Minus the logarithm of the probability that ``model`` gives to the label."""
    wrong = model.margin() * (1 - 2 * F.col(label))
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def later_losses(rows: DataFrame, penalty: float, weeks: list[str]) -> DataFrame:
    """Rows, frauds and summed log-loss of the seven days from each of ``weeks``,
    predicted by a fit with ``penalty`` to all ``rows`` before that time.

    A week with nothing before it can't be predicted and has no row.
    """
    losses = []
    for start in map(parse_utc, weeks):
        earlier = rows.where(F.col("ts") < start)
        if earlier.isEmpty():
            continue
        weights = fit_classifier(earlier, penalty=penalty).weights
        week = rows.where((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 7 DAYS")))
        losses.append(week.agg(F.count("*").alias("rows"), F.count_if(F.col("tx_fraud") == 1).alias("frauds"), F.sum(log_loss(weights)).alias("loss")))
    return reduce(DataFrame.union, losses, rows.sparkSession.createDataFrame([], "rows long, frauds long, loss double"))


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """One row per term: the intercept, then each feature in model order."""
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(c)) for n, c in zip(model.feature_names, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def registry_path(root: str) -> str:
    return f"{root.rstrip('/')}/registry"


def model_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/{version}"


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry table under ``root``; empty if nothing is registered yet."""
    try:
        return spark.read.schema(REGISTRY_SCHEMA).parquet(registry_path(root))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # nothing registered under this root yet
            return spark.createDataFrame([], REGISTRY_SCHEMA)
        raise


def _saved_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers of the version folders of ``name``, registered or not; 0 at least."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/*")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    names = [f.getPath().getName() for f in found]
    return [0, *[int(n) for n in names if n.isdigit()]]


def save_model(
    spark: SparkSession,
    fitted: FittedModel,
    root: str,
    name: str = MODEL_NAME,
    known_versions: DataFrame | None = None,
    stage: str = "none",
) -> LinearModel:
    """Save ``fitted`` as the next version of ``name`` and register it.

    The next version is one above every version in the registry at ``root``,
    in ``known_versions`` (e.g. versions registered elsewhere) and among the
    folders that an interrupted save may have left unregistered. Saving
    into a version folder that exists fails rather than overwriting it, so
    two trainings racing for the same number cannot replace each other.
    """
    registry = read_registry(spark, root).where(F.col("model_name") == name)
    if known_versions is not None:
        registry = registry.unionByName(
            known_versions.where(F.col("model_name") == name).select(*registry.columns)
        )
    top = registry.agg(F.max("version")).first()[0]
    version = max(int(top or 0), *_saved_versions(spark, root, name)) + 1
    fitted.pipeline.write().save(model_path(root, name, version))
    w = fitted.weights
    row = (
        version,
        name,
        stage,
        _dt.datetime.now(_dt.timezone.utc),
        float(w.intercept),
        list(w.feature_names),
        [float(c) for c in w.coefficients],
        float(w.threshold),
    )
    spark.createDataFrame([row], REGISTRY_SCHEMA).write.mode("append").parquet(registry_path(root))
    return LinearModel(
        version=version,
        intercept=w.intercept,
        feature_names=w.feature_names,
        coefficients=w.coefficients,
        threshold=w.threshold,
        model_name=name,
        stage=stage,
    )


def load_pipeline(root: str, name: str, version: int) -> PipelineModel:
    """The saved MLlib pipeline of a pinned version (for ``transform``)."""
    return PipelineModel.load(model_path(root, name, version))


def latest_version(spark: SparkSession, root: str, name: str = MODEL_NAME) -> int:
    top = read_registry(spark, root).where(F.col("model_name") == name).agg(F.max("version")).first()[0]
    if top is None:
        raise KeyError(f"no version of {name} is registered under {root}")
    return int(top)


def pipeline_scores(pipeline: PipelineModel, df: DataFrame, keep=("transaction_id",)) -> DataFrame:
    """``p_fraud`` and ``prediction`` from MLlib's own ``transform``."""
    out = pipeline.transform(df)
    return out.select(
        *keep,
        vector_to_array("probability")[1].alias("p_fraud"),
        F.col("prediction").alias("prediction"),
    )
