"""Synthetic text data. All words, pages and insults in these tests are fictional."""

import random
import re

SYLLABLES = "ba be bo da de do ka ke ko la le lo ma me mo na ne no ré ña".split()

# Names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "shard digest score kept n_words copies cuts lines rejected_id toxic least".split()
)


def prose(seed: object, words: int) -> str:
    """Generate sentences of about nine words each, deterministically for a given seed."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    words = words_of(text)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"x{rng.randrange(50)}"], [], [words[i]] * 2])
    return " ".join(words)


LONG_DOC_WORD_COUNT = 400_000

# Null, empty and blank texts, special characters, a null ID, a duplicate row and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "\x00 É é 😀 \x1c"),
    (None, prose("no id", 60)),
    (-5, prose("twice", 60)),
    (-5, prose("twice", 60)),
    (2**63 - 1, prose("long", LONG_DOC_WORD_COUNT)),
]
EDGE_CASE_IDS = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
