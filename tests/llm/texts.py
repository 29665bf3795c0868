"""Invented documents for the tests of corpus operators."""

import random

SYLLABLES = {
    "en": "the and ing tion er th ly ed of wh".split(),
    "de": "der und sch keit ung ein ß ver ich tz".split(),
}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(lang, words, seed):
    """Nonsense words made of a language's typical letter groups."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, langs=None):
    rows = [(i, text, (langs or {}).get(i), "made up", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Null, empty, blank, tiny, very long, non-Latin, control characters and odd white space.
ODD_TEXTS = [None, "", " \t\n", "x", "a b c", "word " * 30_000, "日本語 テキスト 😀 é ß", "\x00 \x1f\x85 end", "A\r\n\x0b\x0cb\n\nb\n"]
