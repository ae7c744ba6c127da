"""BPE encoding and decoding using a transducer lexicon.

The most frequent words in the corpus are BPE-encoded once and compiled with their token IDs into
a minimal acyclic transducer. Spark distributes the file to each node, where workers memory-map it.
Tasks look up words in the lexicon and apply BPE merges only on a miss, so the token IDs match the
tokenizer's regardless of the lexicon's contents.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, octet_length

from crmflow.llm.arrays import Words, interleave, concat_selected_lists
from crmflow.llm.bpe_vocabulary import Vocabulary
from crmflow.llm.frames import with_struct_fields, working_tables
from crmflow.llm.tasks import (
    map_texts,
    prepare_tasks,
    iter_text_slices,
    sanitize_text,
    write_shared_file,
)
from crmflow.llm.transducer import Lexicon, compile_lexicon

WORD_TOKENIZER = "word_bpe_49k.json"

_LIST_BATCH_SIZE = 256


@dataclass(frozen=True)
class Codec:
    """A broadcast tokenizer vocabulary and the name of a lexicon file shipped to all executors."""

    vocabulary: Broadcast
    lexicon_name: str


def build_codec(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    lexicon_words: int = 100_000,
    max_word_bytes: int = 64,
    text_column: str = "text",
) -> Codec:
    """Build a codec whose lexicon holds up to ``lexicon_words`` of the most frequent words.

    Words that occur only once or exceed ``max_word_bytes`` are excluded. Both limits bound the
    lexicon size without affecting token IDs. The tokenizer file defaults to ``word_bpe_49k.json``
    in the local directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    vocabulary = _load_vocabulary(spark, tokenizer_path)
    counts_df = _count_words(
        docs.select(sanitize_text(text_column).alias("text")), vocabulary
    )
    eligible_df = counts_df.filter(
        (col("uses") > 1) & (octet_length("word") <= max_word_bytes)
    )
    word_ids = map_texts(
        spark, "word", lambda words: vocabulary.value.merge(words), "array<int>"
    )
    with working_tables(spark) as materialize:
        top_words_df = select_most_frequent(materialize(eligible_df), lexicon_words)
        lexicon_data = (
            top_words_df.select("word", word_ids.alias("ids")).toArrow().to_pydict()
        )
    entries = dict(zip(lexicon_data["word"], lexicon_data["ids"], strict=True))
    entries |= {
        token: [token_id] for token, token_id in vocabulary.value.special_ids.items()
    }
    path = write_shared_file(spark, "lexicon", ".bin", compile_lexicon(entries))
    spark.sparkContext.addFile(path)
    return Codec(vocabulary, path.rpartition("/")[2])


def encode(
    docs: DataFrame, codec: Codec, text_column: str = "text", with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, optionally, the ``decoded`` text to avoid a second pass.

    Text is not truncated and no special tokens are added; a special token that appears in the text
    maps to its own ID. Null, empty and blank texts produce no IDs. Duplicate rows are preserved.
    Existing columns with the output names are overwritten and all others pass through. Empty input
    produces empty output.
    """
    field_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    def encode_batch(texts: pa.StringArray) -> pa.StructArray:
        vocabulary = codec.vocabulary.value
        ids = encode_texts(
            texts, vocabulary, _load_lexicon(SparkFiles.get(codec.lexicon_name))
        )
        fields = [ids, vocabulary.spell(ids)] if with_decoded else [ids]
        return pa.StructArray.from_arrays(fields, list(field_types))

    schema = ", ".join(map(" ".join, field_types.items()))
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, text_column, encode_batch, schema)
    )


def decode(df: DataFrame, codec: Codec, ids_column: str = "token_ids") -> DataFrame:
    """Add or replace ``decoded`` with the vocabulary's token strings, joined by spaces.

    This matches the behavior of a tokenizer with no decoder. Special tokens are kept, null and
    unknown IDs are skipped, and a null list produces an empty string.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _LIST_BATCH_SIZE):
                yield codec.vocabulary.value.spell(
                    batch[start : start + _LIST_BATCH_SIZE]
                )

    return df.withColumn("decoded", decode_batches(ids_column))


def encode_texts(
    texts: pa.StringArray, vocabulary: Vocabulary, lexicon: Lexicon
) -> pa.ListArray:
    """Encode texts to token IDs, processing each distinct whitespace-delimited chunk once."""
    chunks = Words.of(texts)
    chunk_words = vocabulary.split(chunks.vocabulary)
    words = chunk_words.values.dictionary_encode()

    found, ids = lexicon.look_up(words.dictionary)
    ids = interleave(
        found, ids.filter(found), vocabulary.merge(words.dictionary.filter(~found))
    )

    ids_by_chunk = concat_selected_lists(
        ids, words.indices.to_numpy(), chunk_words.offsets.to_numpy()
    )
    return concat_selected_lists(ids_by_chunk, chunks.codes, chunks.offsets)


def select_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` words with the highest ``uses``, keeping or dropping ties together.

    Sorting the words would send each partition's top rows to a single task, which on a large
    cluster means every row. The cutoff is instead computed from the distinct counts, of which a
    corpus of n words has fewer than sqrt(2n).
    """
    histogram = (
        counts_df.groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(limit + 1)
        .toArrow()
    )
    excluded_counts = histogram["uses"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > limit
    ]
    return counts_df.filter(col("uses") > int(excluded_counts.max(initial=0)))


def _load_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    prepare_tasks(spark)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    with open(path, encoding="utf-8") as tokenizer_file:
        return spark.sparkContext.broadcast(Vocabulary(tokenizer_file.read()))


def _count_words(df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Count the ``uses`` of each ``word``. Chunks are aggregated first so each is split once."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in map(Words.of, iter_text_slices(batch["text"])):
                counts = np.bincount(chunks.codes)
                yield pa.record_batch({"chunk": chunks.vocabulary, "uses": counts})

    uses = F.sum("uses").alias("uses")
    chunks_df = (
        df.mapInArrow(count_chunks, "chunk string, uses long")
        .groupBy("chunk")
        .agg(uses)
    )
    words = map_texts(
        df.sparkSession,
        "chunk",
        lambda batch: vocabulary.value.split(batch),
        "array<string>",
    )
    words_df = chunks_df.select(words.alias("words"), "uses")
    return (
        words_df.select(explode("words").alias("word"), "uses")
        .groupBy("word")
        .agg(uses)
    )


@lru_cache(maxsize=2)
def _load_lexicon(path: str) -> Lexicon:
    return Lexicon(path)
