"""Text encoders that convert cleaned descriptions to embedding vectors."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

# Encoder context window; longer texts are truncated.
MAX_TOKENS = 128
EMBEDDING = "embedding"


class TextEncoder(Protocol):
    """Interface for encoders that map a text to a vector. The vector must depend only on that text."""

    name: str
    dimensions: int

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add the MLlib vector ``embedding`` for a column of cleaned, non-null text."""


def _tokens(column: str) -> Column:
    return F.slice(F.split(column, " "), 1, MAX_TOKENS)


@dataclass(frozen=True)
class HashingEncoder:
    """Encodes text as L2-normalised hashed term frequencies. Needs no model files and runs entirely in the JVM."""

    dimensions: int

    @property
    def name(self) -> str:
        return f"hashing-{self.dimensions}"

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        hashing_tf = HashingTF(
            numFeatures=self.dimensions, inputCol="_tokens", outputCol="_counts"
        )
        counts_df = hashing_tf.transform(df.withColumn("_tokens", _tokens(column)))
        return (
            Normalizer(inputCol="_counts", outputCol=EMBEDDING)
            .transform(counts_df)
            .drop("_tokens", "_counts")
        )


@dataclass(frozen=True)
class BatchEncoder:
    """Encodes text with a user-supplied model, such as a sentence transformer.

    ``load`` runs once per Python worker and returns a function that maps an array of texts to their vectors.
    """

    name: str
    dimensions: int
    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 64

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        encode_udf = predict_batch_udf(
            self.load, return_type=ArrayType(FloatType()), batch_size=self.batch_size
        )
        return df.withColumn(
            EMBEDDING, array_to_vector(encode_udf(F.array_join(_tokens(column), " ")))
        )


class NoEncoder:
    """No-op encoder for model sets in which every model reads the text directly."""

    name = "none"
    dimensions = 0

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        return df


NO_ENCODER = NoEncoder()
# Embeddings returned as dense arrays should be low-dimensional. The models use sparse vectors, so they can
# afford enough dimensions to make hash collisions rare.
COMPACT_ENCODER = HashingEncoder(64)
MODEL_ENCODER = HashingEncoder(8192)
_BUILTIN_ENCODER_TYPES = {
    cls.__name__: cls for cls in (HashingEncoder, BatchEncoder, NoEncoder)
}


def serialize_encoder(encoder: TextEncoder) -> bytes:
    """Pickle an encoder. For built-in types, only the class name and settings are stored, not the class itself."""
    type_name = type(encoder).__name__
    return cloudpickle.dumps(
        (type_name, vars(encoder))
        if type(encoder) is _BUILTIN_ENCODER_TYPES.get(type_name)
        else (None, encoder)
    )


def deserialize_encoder(data: bytes) -> TextEncoder:
    """Restore an encoder from ``serialize_encoder`` output. Unpickling executes any code in ``data``."""
    type_name, payload = cloudpickle.loads(data)
    return _BUILTIN_ENCODER_TYPES[type_name](**payload) if type_name else payload


def with_embedding_array(
    df: DataFrame, column: str, encoder: TextEncoder = COMPACT_ENCODER
) -> DataFrame:
    """Add ``embedding`` as a plain array of floats."""
    return encoder.encode(df, column).withColumn(
        EMBEDDING, vector_to_array(F.col(EMBEDDING), "float32")
    )
