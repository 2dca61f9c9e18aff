"""Synthetic texts for tests, including edge cases."""

import random

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    "It's   two  spaces,\tand a tab\r\nor two\n\nlines. We'll see\n 's \n's",
    "trailing spaces   ",
    "  <|endoftext|> a\n\n<|endoftext|><|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <b",
    "no-break\u00a0 \u00a0space \u2003 wide \u3000x \x85y \x1c\x1f z\x00z \x0b\x0cw",
    "naïve e\u0301 \u0301 ΟΔΟΣ İstanbul straße привет мир 日本語 のテキスト 🙂🙂 👩\u200d👩\u200d👧",
    "3.14159 1,000,000 ½ ²³ 2024-01-01",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ........ ================ !!!!!!! ▁ under▁bar ▁▁",
    "abracadabra" * 400,
    " " * 700 + "x",
    "a very long text, " * 20_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su tra vel on ir ush"
) -> str:
    """Generate sentences of random pseudo-words, weighted towards short words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = []
    for index in range(n_words):
        word = "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 2, 3, 4])))
        word = word.capitalize() if index == 0 or words[-1][-2] == "." else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0])
    return "".join(words).rstrip()


def make_doc_rows(texts) -> list[tuple]:
    """Build ``(doc_id, text)`` rows matching :data:`DOCS_SCHEMA`."""
    return list(enumerate(texts))
