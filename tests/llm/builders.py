"""Small tables with odd rows, and texts made up for the tests."""

import random

WORDS = "river stone market window teacher garden music letter bridge winter paper engine forest island coffee number".split()

#: Made-up texts: null, empty, blank, non-ASCII, special strings, no line ends, long words, repeats.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "Ünïcode straße İstanbul 北京 привет 👩‍👩‍👧 é",
    "<|endoftext|> inside <|endoftext|>text</s><s> and <pad>",
    "x" * 5000,
    "don't we'll I'M  two  blanks\r\n\r\nlines here end   ",
    "1234567 3.14 a,b;c . , ... !? (x) [y]\n\n\n",
    "same line\nsame line\nsame line",
]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(300)) for _ in range(n))


def documents(spark, texts, sources=None):
    """Documents with columns that clash with names the operators use inside."""
    rows = [(i, t, sources[i] if sources else "site", "en", -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n int, words string")
