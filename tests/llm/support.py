"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.inputs import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "7",
    "Ünï\x00code 😀 中文",
    "It's <|endoftext|>",
    "long " * 30_000,
    "7",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "id key rank size count range bucket score kept shard slot offset recipe host path rule payload".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs and extra columns that test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))
    )


def generate_random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def shingle_counts(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        1
        / sum(
            n * max(a / x[shingle], b / y[shingle])
            for (a, b), n in weight_pairs.items()
        )
        for shingle in x & y
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
