"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

# Made-up texts: empty, null, white space of all kinds, scripts, literal special strings, repeats.
ODD_TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "a   b\n c\t\td  ", "ﬁ ｆｕｌｌ é é", "<s> x </s><unk> <|endoftext|>",
    "▁▁a ▁ b", "日本語 𝒳 \U0001f600", "\x00 a\x00b", "a" * 3000, " x 　y", "same text here", "same text here",
    "It's THE dog's 12345 bones; they're 'theirs'.\n\nNo \r\n more.",
]


def odd_texts(n: int = 300) -> list[str | None]:
    """:data:`ODD_TEXTS` and ``n`` random strings over awkward characters."""
    rnd = random.Random(1)
    return ODD_TEXTS + ["".join(rnd.choice(" \n\tabthe▁é日\xa0.") for _ in range(rnd.randrange(40)))
                        for _ in range(n)]


def documents(spark, texts):
    """Rows with a null key, a repeated key, and extra columns named like results."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)] + [(None, "no key", "x", 0.0), (0, "again", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, key double")
