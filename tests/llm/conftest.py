"""A small corpus with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

LANGS = {"en": "the of and that with from this have which were", "fr": "les une dans pour avec sur être était où très", "de": "und der nicht eine für über werden können größe nach"}


def make_text(rng: random.Random, lang: str, n: int) -> str:
    common = LANGS[lang].split()
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(5)
    rows = [(k, make_text(rng, lang, rng.randint(60, 250)), lang) for k, lang in enumerate(list(LANGS) * 20)]
    passage = make_text(rng, "en", 60)
    rows += [(100 + k, f"{make_text(rng, 'en', 80)}\n{passage}  {make_text(rng, 'en', 40)}", "en") for k in range(3)]
    near = rows[0][1].split()
    near[30] = "changed"
    rows += [(110, " ".join(near), "en"), (111, rows[0][1], "en"), (112, rows[0][1], None)]
    rows += [(120, None, "en"), (121, "", None), (122, " \n\t ", "en"), (123, "12 34 !!", "en"), (124, "word", "en")]
    rows += [(130, "again " * 400, "en"), (131, "é" * 700, "fr"), (132, make_text(rng, "de", 20_000), "de")]
    rows += [(None, "without id " + passage, "en"), rows[5], rows[5]]
    return rows


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """The corpus, with extra columns named like those the operators use inside."""
    rows = [(*r, "x", 1, ["y"]) for r in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, node string, bucket int, words array<string>").repartition(3)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
