"""BPE encoding and decoding of a corpus using a compiled lexicon.

Spark computes word frequencies for the corpus. The most frequent words and their token ids are compiled into a
transducer that executors memory-map. All other words fall back to exact BPE merging, so the lexicon only affects
performance: ids and decoded texts match the ``tokenizers`` library without added special tokens, truncation or padding.
"""

import os
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import to_list_array
from martwright.llm.batches import map_batches, select_texts
from martwright.llm.bpe.lexicon import (
    MAX_WORD_BYTES,
    Lexicon,
    compile_lexicon,
    fits_lexicon,
)
from martwright.llm.bpe.vocabulary import Vocabulary
from martwright.sources.files import write_bytes
from martwright.sources.scratch import materialized, make_scratch_folder


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class CorpusTokenizer:
    """A BPE tokenizer whose vocabulary and lexicon are distributed to the executors. Neither grows with the corpus.

    Every method returns one row per input row, even with null or duplicate ids, and ignores extra columns.
    Null text is treated as empty, and a special token's string in a text is encoded as that token.
    """

    vocabulary: Broadcast
    lexicon_name: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CorpusTokenizer":
        """Load a tokenizer and build its lexicon from the vocabulary's whole words, without scanning a corpus."""
        vocabulary = spark.sparkContext.broadcast(Vocabulary(path))
        return cls._with_lexicon(spark, vocabulary, vocabulary.value.whole_words())

    @classmethod
    def for_corpus(
        cls, documents: DataFrame, path: str, lexicon_words: int = 100_000
    ) -> "CorpusTokenizer":
        """Load a tokenizer and build its lexicon from the corpus's ``lexicon_words`` most frequent repeated words."""
        spark = documents.sparkSession
        vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

        def count_words(texts: pa.Array) -> list[pa.Array]:
            counts = vocabulary.value.splitter.split(texts).flatten().value_counts()
            return counts.filter(
                pc.less_equal(pc.binary_length(counts.field("values")), MAX_WORD_BYTES)
            ).flatten()

        counts_df = map_batches(
            select_texts(documents).select("text"),
            count_words,
            "word binary, uses bigint",
        )
        with materialized(
            counts_df.groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .filter("uses > 1")
        ) as totals_df:
            return cls._with_lexicon(
                spark, vocabulary, _most_frequent_words(totals_df, lexicon_words)
            )

    @classmethod
    def _with_lexicon(
        cls, spark: SparkSession, vocabulary: Broadcast, words: list[bytes]
    ) -> "CorpusTokenizer":
        words = [word for word in words if fits_lexicon(word)]
        ids = vocabulary.value.merge(pa.array(words, pa.binary())).to_pylist()
        name = f"lexicon-{uuid.uuid4().hex}.bin"
        path = f"{make_scratch_folder(spark, 'lexicon')}/{name}"
        write_bytes(spark, path, compile_lexicon(dict(zip(words, ids))))
        spark.sparkContext.addFile(path)
        return cls(vocabulary, name)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode each document, returning its ``doc_id`` and token ``ids``."""
        ddl = "doc_id bigint, ids array<int>"
        return map_batches(
            select_texts(documents),
            lambda doc_ids, texts: (doc_ids, self.encode_batch(texts)),
            ddl,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null and unknown token ids are skipped."""
        ids_df = encoded_df.select(
            F.col("doc_id").cast("bigint"), F.col("ids").cast("array<bigint>")
        )
        ddl = "doc_id bigint, text string"
        return map_batches(
            ids_df,
            lambda doc_ids, ids: (doc_ids, self.vocabulary.value.spell(ids)),
            ddl,
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode each document in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""

        def encode_decode(doc_ids: pa.Array, texts: pa.Array) -> tuple:
            ids = self.encode_batch(texts)
            return doc_ids, ids, self.vocabulary.value.spell(ids)

        return map_batches(
            select_texts(documents),
            encode_decode,
            "doc_id bigint, ids array<int>, decoded string",
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token ids inside a Spark task. Each distinct word is encoded once."""
        vocabulary = self.vocabulary.value
        words = vocabulary.splitter.split(texts)
        dict_encoded = words.flatten().dictionary_encode()
        in_lexicon, lexicon_ids = Lexicon(SparkFiles.get(self.lexicon_name)).look_up(
            dict_encoded.dictionary
        )
        ids_by_word = pa.concat_arrays(
            [lexicon_ids, vocabulary.merge(dict_encoded.dictionary.filter(~in_lexicon))]
        )
        positions = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        ordered_ids = ids_by_word.take(positions[dict_encoded.indices.to_numpy()])
        return to_list_array(
            ordered_ids.offsets.to_numpy()[words.offsets.to_numpy()], ordered_ids.values
        )


def _most_frequent_words(df: DataFrame, k: int) -> list[bytes]:
    """Return the top ``k`` words by frequency.

    A log-scale histogram filters out rare words first; otherwise every partition would emit its own top ``k``.
    """
    log_freq = F.floor(F.log2("uses"))
    min_log_freq = num_words = 0
    for min_log_freq, bin_count in sorted(
        df.groupBy(log_freq).count().collect(), reverse=True
    ):
        if (num_words := num_words + bin_count) >= k:
            break
    return (
        df.filter(log_freq >= min_log_freq)
        .orderBy(F.desc("uses"), "word")
        .limit(k)
        .toArrow()["word"]
        .to_pylist()
    )
