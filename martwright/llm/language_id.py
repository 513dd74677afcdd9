"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labeled documents. Executors then apply it to all windows of every text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import enumerate_within_groups, flatten_to_bytes, translate
from martwright.llm.batches import make_batch_udf, sanitized_text
from martwright.llm.byte_network import (
    WINDOW_STRIDE,
    ByteNetwork,
    extract_windows,
    softmax,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_IS_LETTER_BYTE = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. ``network`` is ``None`` if there was no labeled training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        sample_rows: int = 8000,
        sample_chars: int = 1024,
        steps: int = 800,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

        Training uses at most ``sample_rows`` rows, balanced across languages, and a random excerpt of at most
        ``sample_chars`` characters from each. The sample depends on the rows and ``seed``, not on partitioning.
        """
        sample = _sample_training_data(labeled_docs, sample_rows, sample_chars, seed)
        if not len(sample):
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        content, offsets = _preprocess_texts(sample["text"].combine_chunks())
        return cls(
            tuple(languages), ByteNetwork.train(content, offsets, labels, steps, seed)
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each input row.

        Predictions use the full text, weighting each window by its letter count. Ties are broken alphabetically by
        language. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has
        no languages. Ids may be null or duplicated, and other columns are ignored.
        """
        predictions = documents.select(
            F.col("doc_id").cast("bigint"),
            self._prediction(documents).alias("prediction"),
        )
        return predictions.select("doc_id", "prediction.*")

    def drop_unidentified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Keep the rows whose language is identified with a score of at least ``min_score``, preserving all columns.

        Each row is scored independently within its partition, so no shuffle is needed.
        """
        prediction = self._prediction(documents)
        return documents.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _prediction(self, documents: DataFrame) -> Column:
        predict_udf = make_batch_udf(
            documents.sparkSession,
            self._predict_batch,
            "lang_pred string, score double",
        )
        return predict_udf(
            sanitized_text(), F.col("text").rlike(_LETTER).eqNullSafe(True)
        )

    def _predict_batch(self, texts: pa.Array, has_letter: pa.Array) -> tuple:
        if self.network is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        content, offsets = _preprocess_texts(texts)
        text_indices, window_indices = enumerate_within_groups(
            -(-np.diff(offsets) // WINDOW_STRIDE)
        )
        windows = extract_windows(
            content,
            offsets[text_indices] + window_indices * WINDOW_STRIDE,
            offsets[text_indices + 1],
        )
        weights = (
            translate(windows, _IS_LETTER_BYTE)
            .reshape(windows.shape)
            .sum(axis=1, keepdims=True, dtype=float)
        )
        group_starts = np.flatnonzero(window_indices == 0)
        logit_sums = np.add.reduceat(
            weights * self.network.scores(windows), group_starts
        )
        probs = softmax(
            logit_sums / np.maximum(np.add.reduceat(weights, group_starts), 1)
        )
        predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
        return pc.if_else(has_letter, predicted_langs, UNDETERMINED), pc.if_else(
            has_letter, probs.max(axis=1), 0.0
        )


def _preprocess_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and flatten them to bytes, padding with spaces so the first and last words are delimited too."""
    return flatten_to_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )


def _sample_training_data(
    labeled_docs: DataFrame, sample_rows: int, sample_chars: int, seed: int
) -> pa.Table:
    labeled_docs = labeled_docs.select(
        F.make_valid_utf8("text").alias("text"), "lang"
    ).filter("lang IS NOT NULL")
    lang_counts = labeled_docs.groupBy("lang").count().limit(sample_rows + 1).collect()
    if len(lang_counts) > sample_rows:
        raise ValueError(
            f"There are more languages than the {sample_rows} rows to learn them from"
        )

    # A uniform hash scaled by the language's row count is a row's expected rank within that language,
    # so taking the lowest ranks balances the sample across languages.
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string, bigint>")
    text_hash = F.xxhash64(F.lit(seed), "text")
    rank = F.pmod(text_hash, F.lit(2**40)) / 2**40 * count_by_lang[F.col("lang")]
    start = (
        F.pmod(
            F.shiftright(text_hash, 40),
            F.greatest(F.length("text") - sample_chars + 1, F.lit(1)),
        )
        + 1
    )
    excerpt = F.substring("text", start.cast("int"), F.lit(sample_chars))
    sampled = labeled_docs.filter(rank < sample_rows).select(
        rank.alias("rank"), "lang", excerpt.alias("text")
    )
    # Duplicate texts have the same hash and would crowd other texts out of the sample.
    deduplicated = sampled.filter(F.col("text").rlike(_LETTER)).distinct()
    return deduplicated.orderBy("rank", "lang", "text").limit(sample_rows).toArrow()
