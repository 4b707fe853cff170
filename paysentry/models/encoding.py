"""Model inputs: category encoding and the feature vector.

The five categorical columns are encoded with one ``StringIndexer`` fitted on train
users: the distinct non-null values sorted ascending get 0, 1, 2, ...; null and values
never seen in training share the next index.  Indices carry nominal metadata, so the
tree learners split them as categories (sets of values), not as ordered numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.operators.user_features import FEATURE_TABLE_COLUMNS

CATEGORICAL = ["gender", "reg_country", "traffic_type", "card_type", "transaction_type"]
NOT_FEATURES = ["id_user", "timestamp_reg", "email", "is_fraud", "split"]
# Model features in feature-table order; categories are replaced by their index.
MODEL_FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in NOT_FEATURES]


def index_column(c: str) -> str:
    return f"{c}_idx"


def fit_encoder(train: DataFrame) -> StringIndexerModel:
    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=[index_column(c) for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    return indexer.fit(train.select(*CATEGORICAL))


def encode(encoder: StringIndexerModel, df: DataFrame) -> DataFrame:
    """Adds ``<category>_idx`` double columns."""
    return encoder.transform(df)


def category_sizes(encoder: StringIndexerModel) -> dict[str, int]:
    """Number of index values per category, the shared null/unseen index included."""
    return {c: len(labels) + 1 for c, labels in zip(CATEGORICAL, encoder.labelsArray)}


def assemble(encoded: DataFrame, output: str = "features") -> DataFrame:
    """Adds the feature vector in ``MODEL_FEATURES`` order."""
    cast = encoded.select(
        "*", *[F.col(c).cast("double").alias(f"_{c}_d") for c in MODEL_FEATURES if c not in CATEGORICAL]
    )
    inputs = [index_column(c) if c in CATEGORICAL else f"_{c}_d" for c in MODEL_FEATURES]
    return VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error").transform(cast)


def encoded_indices(encoder: StringIndexerModel, df: DataFrame) -> DataFrame:
    """id_user, split and the five category indices as ints."""
    enc = encode(encoder, df)
    return enc.select(
        "id_user", "split", *[F.col(index_column(c)).cast("int").alias(index_column(c)) for c in CATEGORICAL]
    )
