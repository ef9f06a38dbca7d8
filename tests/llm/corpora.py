"""Small documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, h string"
FRENCH = "le la les un une dans pour avec sur nous vous être très chose maison jardin école rivière montagne toujours jamais".split()
ENGLISH = "the and of with from this that house garden school river mountain always never when where which thing small great".split()


def prose(words: list[str], n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def row(doc_id, text, lang="en", source="a"):
    """A document with two more columns named like columns that operators use inside."""
    return (doc_id, text, lang, source, len(text or ""), 7, "x")


def documents() -> list[tuple]:
    """Copies, near copies, texts that share a passage, and texts that are null, empty, short, long or odd."""
    base, passage = prose(ENGLISH, 120, 1), prose(ENGLISH, 40, 2)
    changed = base.split()
    changed[60] = "changed"
    out = [
        row(10, base), row(11, base), row(12, " ".join(changed), source="b"), row(13, base.upper(), source="b"),
        row(20, prose(FRENCH, 60, 3), "fr", None), row(21, prose(FRENCH, 50, 4) + "\n" + passage, "fr", "b"),
        row(22, passage + "\t" + prose(ENGLISH, 30, 5)), row(23, passage + " " + passage, source="c"),
        row(30, None), row(31, ""), row(32, " \n\t "), row(33, "one"), row(34, "é 12 ½", None, None), row(35, "1234 !!"),
        row(36, "la " * 300), row(37, prose(ENGLISH, 30_000, 6), source="c"), row(38, "<|endoftext|> twice <|endoftext|>"),
    ]
    return out + [row(40 + k, prose(ENGLISH if k % 2 else FRENCH, 60 + k, 100 + k), "en" if k % 2 else "fr", "abc"[k % 3]) for k in range(30)]
