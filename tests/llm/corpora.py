"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï côdé  İstanbul ΟΔΟΣ 😀 é\x00\x1f \x01 it's",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random text with a skewed word distribution, where lower word ids are more frequent."""
    rng = random.Random(seed)
    syllables = "ka lo mi tre sun é ver do pi nach ung ti on ra be sh".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")
        for word_id in word_ids
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate rows with random ids, covering exact and near-duplicates, a shared passage, repetition and edge cases."""
    base_text = generate_text(1, 400)
    shared_passage = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 3,
        *(edited(base_text, i, 2 + i) for i in range(12)),
        *(
            f"{generate_text(100 + i, 5 * i)}\n{shared_passage}  {generate_text(200 + i, 70)}"
            for i in range(30)
        ),
        *(generate_text(300 + i, 300, vocabulary=3) for i in range(4)),
        *("a" * 700, "ab" * 90, "x " * 200, f"{generate_text(3, 40)} " * 5),
    ]
    return list(zip(random.Random(seed).sample(range(-20, 1000), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by `doc_id`, asserting that each `doc_id` is unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
