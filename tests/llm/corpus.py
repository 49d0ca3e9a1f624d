"""Synthetic test documents: generated prose in pseudo-languages, plus edge-case rows."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

LANGUAGES = {
    "en": (
        "the of and to in is that".split(),
        "th ing er an ly sh wh ble tion ea".split(),
    ),
    "de": (
        "der die und das ist mit".split(),
        "sch ung keit ver ü ä ein lich tz pf".split(),
    ),
    "es": ("el los que y con por".split(), "ción ado ñ rr mente ó ll ez ga ja".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  leading and trailing  ",
    "it's 'll 've   wide\n\n gaps \n here.\nNext, line.\n",
    "a  b  c 　d \u0085 e\x1c f\x1f",
    "<|endoftext|> x <|endoftext|>y  <|endoftext|>\n<|startoftext|> </s> ▁ a▁ ▁b",
    "汉字没有空格。😀 👩‍👩‍👧 é ́x İSTANBUL ΟΔΟΣ ß",
    "12345 678.90, 1e10 #*$%&|<> ...,,, a.,b",
    "nul\x00inside",
    "\nthe first line is empty",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences that mix pseudo-words with real function words."""
    rng = random.Random(f"{lang}{seed}")
    function_words, syllables = LANGUAGES[lang]
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(function_words) if rng.random() < 0.3 else pseudo_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 6, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator[0] == "."
    return "".join(parts).strip()


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
    )


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return docs.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))
