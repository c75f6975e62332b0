"""A small made-up corpus with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, length int, key int"


def corpus() -> list[tuple]:
    """Texts of invented words; the extra columns carry names that operators use inside."""
    chance = random.Random(4)
    word = lambda: "".join(chance.choice(["ba", "ne", "lo", "ŭi", "St", "rum", "é"]) for _ in range(chance.randint(1, 4)))
    prose = lambda n: " ".join(word() + (".\n" if i % 12 == 11 else "") for i in range(n))
    passage, line = prose(70), "One line that many documents share.\n"
    base = prose(120)
    edited = base.split(" ")
    edited[60] = "changed"
    texts = [prose(90), base, None, "", " ", "one two", "one  two", "ONE two", "12 345 ---", base, " ".join(edited),
             prose(40) + passage + prose(30), line + prose(20), passage, line.upper() + prose(9) + "\n" + line,
             prose(20) + passage, "a" * 3000, "x y " * 400, prose(9000), "tab\tand\x0bfeed\x0c " + line, passage + passage,
             "<|endoftext|> ΟΔΟΣ İ   \x1c end", line, prose(60) + base]
    return [(3 * i % 31, text, "xx", "made up", 0, "k", 1, 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The corpus with one repeated row and one row without an id."""
    return spark.createDataFrame([*rows, rows[1], (None, "no id " * 60, None, None, None, None, None, None)],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(rows) -> dict[int, str]:
    return {row[0]: row[1] or "" for row in rows}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
