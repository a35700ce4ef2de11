"""Small documents that the tests of the corpus operators share; all of it is made up."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, hits int, spans string, id string"
SYLLABLES = {"en": ["the", "ing", "tion", "wh", "ly", "ed", "ou"], "de": ["sch", "ein", "ung", "keit", "ü", "ach", "der"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(seed: int = 5) -> list[tuple]:
    """Texts in two languages with copies, near copies, shared lines, NULLs, empty and very long texts."""
    rng = random.Random(seed)
    texts = [(sentence(rng, lang, rng.randint(3, 90)).capitalize() + ".\n" + sentence(rng, lang, 12), lang)
             for lang in ("en", "de") for _ in range(40)]
    shared = sentence(rng, "en", 15)
    texts += [(f"{t}\n{shared}", lang) for t, lang in texts[:8]]
    texts += [texts[3], (texts[4][0] + " the", "en"), (None, None), (None, "en"), ("", "en"), (" \n\t ", "de"), ("12 345 !!", "en"),
              (sentence(rng, "en", 30_000), "en"), ("Ünï 😀   the\x00ing", None)]
    rows = [(i, t, lang, "web", len(t or ""), "k", 1, "s", "i") for i, (t, lang) in enumerate(texts)]
    return [*rows, rows[2], (None, texts[5][0], "en", None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
