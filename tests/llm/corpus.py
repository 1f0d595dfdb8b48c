"""Small made-up documents with the oddities that operators must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, score string, key string, size string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeiou") + rng.choice("bcdfglmnprst") for _ in range(rng.randint(1, 3))) for _ in range(count)]


def documents() -> list[tuple]:
    base = words(1, 120)
    passage = " ".join(words(2, 30))
    texts = [
        " ".join(base),
        " ".join(base),  # an exact copy
        " ".join([*base[:60], "changed", *base[61:]]),  # a near copy
        None, "", " \n\t ", "one", "One", "two words", "12345 --- !!!",
        f"{' '.join(words(3, 40))} {passage} {' '.join(words(4, 10))}",
        f"{passage}\n{passage}",
        "é" * 60 + " " + "é" * 60,
        " ".join(words(5, 20_000)),
        "x" * 50_000,
    ]
    rows = [(10 + i, text, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, 0, "a", "b", "c", "d") for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, "a text without an id", None, None, None, None, None, None, None)]
