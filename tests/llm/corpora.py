"""Small test corpora. All texts, including the edge cases and toxic examples, are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "it's <s> and </s>, they'll say <unk>.\n\n<|endoftext|> I'm done,.!",
    "naïve café ▁marked ß İ\u00a0no-break \u2003wide\u3000 \u0085end ",
    "日本語のテキスト、句読点。😀👩‍👩‍👧 𠀀 e\u0301 \ufffd\x00\x1c\x1f nul",
    "line one\r\nline two\r\n\r\n  indented();\r\n\t\ttabs 12345.678",
    " " * 301 + "x",
    "b" + "a" * 3001,
    "ab" * 1500,
    "-=" * 200 + "=" * 777,
]
# Two texts with the same CRC-32.
HASH_COLLISION_TEXTS = ["plumless", "buckeroo"]
TOXIC_WORDS = ["grobnik", "snarfle", "vexmuck"]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score n_tokens ids starts ends decoded_bytes sketch fingerprint group component_id key id checksum place places "
    "content copy kept_text kept_bytes others piece start sequence_id offset count rank host path rule verdict "
    "bad_rate _fields _id _checksum _places _document _copy _shard _before _number _slot _salt _salts _key_hash "
    "windows window cluster distance upper lower previous draw n_words word_chars word_length base_failed kept "
    "number _identity all meta.lang"
).split()

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = "an ber co dé en fu gor hi is ja ke lo mü ne or pa".split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    """Generate random strings from fragments that trigger tokenizer edge cases."""
    rng = random.Random(seed)
    fragments = [
        *"aaeinst  \n\r\t.,'!<=1é▁語😀\u00a0\u2003\x1c",
        "'s",
        "the",
        " the",
        "tion",
        "  ",
        "\n\n",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(count)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def run_embeddings_sql(corpus_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the directory's ``embeddings`` table and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{corpus_dir}/embeddings.parquet'"
        )
        return connection.sql(query).fetchall()


def generate_labelled_corpus(seed: int, count: int) -> tuple[list[dict], list[dict]]:
    """Generate documents and their labels. Every seventh document is toxic, and every sixth is low quality."""
    rng = random.Random(seed)
    corruptions = [
        lambda words: "!! ".join(words).upper(),
        lambda words: " | ".join(words),
        lambda words: " ".join(word for word in words[:9] for _ in range(20)),
    ]
    rows, labels = [], []
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(30, 300)).split(" ")
        is_toxic = doc_id % 7 == 0
        is_low_quality = doc_id % 6 == 0
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(8), rng.choice(TOXIC_WORDS))
        text = rng.choice(corruptions)(words) if is_low_quality else " ".join(words)
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "xx",
                "source": "test",
                "n_chars": len(text),
            }
        )
        labels.append(
            {
                "doc_id": doc_id,
                "quality": int(not is_low_quality),
                "toxic": int(is_toxic),
            }
        )
    return rows, labels
