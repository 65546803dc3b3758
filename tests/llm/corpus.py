"""Small test corpora. All prose is synthetic, generated from the syllables of three artificial languages."""

import re
from collections.abc import Iterable
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hazeline.llm.common.documents import CORPUS_SCHEMAS
from hazeline.sources.inputs import create_local_dataframe

SYLLABLES = {
    "aa": "th er an on ing ed st ble sh wh ou nd".split(),
    "bb": "ción ña ue ll ez ado os ja rr mi bo ta".split(),
    "cc": "ка ло ми ну ре та вы же ст пр ов ни".split(),
}


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"
    n_chars: int | None = None


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, [Document(*row) for row in rows], CORPUS_SCHEMAS["documents"]
    )


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, deletions and insertions applied."""
    words, rng = text.split(), Random(seed)
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = [f"new{seed}x{i}"] * num_inserted
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "12 + 34 = 46",
    "a",
    "  two  spaces\n\nand lines \n",
    "no break em \x1cfield\x85next \x00nul",
    "ÉCOLE İstanbul ǅ ﬁ１ ▁▁mark é",
    "日本語のテキスト 😀👍🏽 \U0010ffff",
    "<s>x</s> <unk> <0x41> a<|endoftext|> <|endoftext|>b it's 'll",
    " " * 300 + "x" * 700 + "=" * 500,
    generate_text(90, 600).replace(" ", ""),
    generate_text(91, 30_000),
]
EDGE_CASE_ROWS = [
    *(Document(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[Document(1100, generate_text(92, 70))] * 2,
    Document(1100, generate_text(93, 70)),
    Document(None, generate_text(92, 70), None, None),
    Document(None, generate_text(94, 70), None, None),
    Document(None, None, None, None),
    Document(-(2**63), generate_text(95, 70)),
    Document(2**63 - 1, generate_text(95, 70)),
]
