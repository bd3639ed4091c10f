"""Caches embeddings within and across runs, so an expensive encoder never re-encodes the same text."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.models.encoders import (
    EMBEDDING,
    BatchEncoder,
    HashingEncoder,
    NoEncoder,
    TextEncoder,
)
from packlens.operators.rows import union_all
from packlens.operators.skew import fits_broadcast, lookup_join, spread_out
from packlens.sources.filesystem import join
from packlens.sources.key_store import KeyStore
from packlens.sources.scratch import materialize

_TEXT = "text"
_NUMBERS_PER_BUCKET = 64_000_000


@dataclass(frozen=True)
class CachingEncoder:
    """Wraps ``encoder`` to produce the same vectors while encoding each distinct text only once.

    If ``folder`` is set, vectors are persisted for later runs. The cache is keyed by the encoder's name and
    dimensions, so an encoder needs a new name whenever its weights change.
    """

    encoder: TextEncoder
    folder: str | None = None

    @property
    def name(self) -> str:
        return self.encoder.name

    @property
    def dimensions(self) -> int:
        return self.encoder.dimensions

    def _store(self, spark: SparkSession) -> KeyStore:
        cache_path = join(
            self.folder,
            f"{self.dimensions}-{quote(self.name, safe='').replace('%', '+')}",
        )
        return KeyStore(
            spark, cache_path, _TEXT, _NUMBERS_PER_BUCKET // max(self.dimensions, 64)
        )

    def _computed(self, texts_df: DataFrame) -> DataFrame:
        dtype = "float32" if isinstance(self.encoder, BatchEncoder) else "float64"
        encoded_df = self.encoder.encode(spread_out(texts_df, [_TEXT]), _TEXT)
        return materialize(
            encoded_df.select(
                _TEXT, vector_to_array(F.col(EMBEDDING), dtype).alias(EMBEDDING)
            )
        )

    def vectors(self, df: DataFrame, column: str) -> DataFrame:
        """Return each distinct non-null text with its ``embedding`` array and an ``is_new`` flag for cache misses."""
        texts_df = df.select(F.col(column).alias(_TEXT)).dropna().distinct()
        if self.folder is None:
            return (
                self._computed(texts_df)
                .withColumn("is_new", F.lit(True))
                .withColumnRenamed(_TEXT, column)
            )
        store = self._store(df.sparkSession)
        result_dfs = []
        if store.exists():
            cached_df = materialize(store.find(texts_df := materialize(texts_df)))
            texts_df = texts_df.join(cached_df, _TEXT, "left_anti")
            result_dfs.append(cached_df.withColumn("is_new", F.lit(False)))
        result_dfs.append(
            store.add(self._computed(texts_df)).withColumn("is_new", F.lit(True))
        )
        return union_all(*result_dfs).withColumnRenamed(_TEXT, column)

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``embedding`` with a skew-aware join that spreads very frequent texts over several tasks."""
        df = materialize(df)
        vectors_df = self.vectors(df, column).drop("is_new")
        joined_df = lookup_join(
            df, vectors_df, column, "inner", fits_broadcast(vectors_df)
        )
        return joined_df.select(
            *df.columns, array_to_vector(F.col(EMBEDDING)).alias(EMBEDDING)
        )


def wrap_with_cache(encoder: TextEncoder, folder: str | None = None) -> TextEncoder:
    """Wrap ``encoder`` in a ``CachingEncoder``, unless encoding is cheaper than a cache lookup."""
    if isinstance(encoder, CachingEncoder):
        return CachingEncoder(encoder.encoder, folder or encoder.folder)
    return (
        encoder
        if isinstance(encoder, HashingEncoder | NoEncoder)
        else CachingEncoder(encoder, folder)
    )
