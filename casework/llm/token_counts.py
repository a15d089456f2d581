"""Token counts cached by text digest, so each text is encoded only once per tokenizer version.

The cache is a Parquet table of `digest` and `n_tokens`, partitioned by `tokenizer` version. Each
run anti-joins its digests against the cache, encodes one document per cache miss, and appends the
new counts. Recounting a mostly unchanged corpus therefore costs little more than hashing it. A new
tokenizer file or library release starts from an empty partition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.documents import (
    document_key,
    select_representative_keys,
    deduplicate_by_keys,
    sanitised_text,
)
from casework.llm.tasks import apply_text_udf
from casework.llm.tokenizer import ENCODE_BYTES, ID_TYPE, TokenizerFile
from casework.operators.skew import lookup_join
from casework.sources.storage import exists, materialize, scratch_scope
from casework.sources.tables import create_empty_df

CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row's full, normalised text.

    By default, normalisation replaces null with the empty string (zero tokens) and repairs invalid
    UTF-8. Anything more would change the counts, so it is left to `normalise`: pass any
    preprocessing used for training, such as normalising line endings. Texts that are identical
    afterwards share a cache entry.

    Duplicate rows and rows with a null id are preserved, other columns are ignored, and empty input
    returns no rows. Duplicate cache entries appended by concurrent runs are harmless.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    text = normalise(sanitised_text()) if normalise else sanitised_text()
    texts = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select(document_key().alias("key"), n_bytes, digest))

    def count_batch_tokens(batch: pa.Array) -> np.ndarray:
        id_bytes = pc.binary_length(tokenizer.encode(batch)).to_numpy()
        return id_bytes.astype(np.int64) // ID_TYPE.itemsize

    with scratch_scope(spark):
        distinct = select_representative_keys(digests, "digest")
        cache_misses = materialize(
            distinct.join(_read_cached_counts(spark, cache_path), "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            n_tokens = apply_text_udf(
                spark, count_batch_tokens, "long", ENCODE_BYTES
            ).alias("n_tokens")
            new_entries = deduplicate_by_keys(texts, digests, cache_misses).select(
                digest, n_tokens
            )
            new_entries.write.mode("append").parquet(cache_path)

    counts = (
        _read_cached_counts(spark, cache_path)
        .join(digests.select("digest").distinct(), "digest")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    doc_counts = lookup_join(digests, materialize(counts), "digest")
    return doc_counts.select("key.doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not exists(spark, cache_path):
        return create_empty_df(spark, CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
