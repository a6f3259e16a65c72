"""Small tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces ",
    "tabs\tand\n\nlines\r\n",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "日本語のテキスト 🙂 naïve Ünïcödé",
    "<|endoftext|> </s> <unk> <0x0A> ▁x▁",
    "nul \x00 byte \x1f and \u00a0 \u3000 wide spaces",
    "word " * 3000,
    "x" * 5000,
    "It's we'LL 123abc 4.5!?",
]


def prose(seed: int, words: int) -> str:
    """Words of a small invented vocabulary."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choice(["ka", "lo", "mi", "ten", "ur", "sho"]) for _ in range(dice.randint(1, 4))) for _ in range(words))


def frame(spark, texts, extra="text string, score string, _order string"):
    """``doc_id``, ``text`` and two more columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in enumerate(texts)], f"doc_id long, {extra}")
